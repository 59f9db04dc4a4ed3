"""Field extraction from raw CSV lines and run folder names."""

from pyspark.sql import Column, functions as F

from loadlens.functions.timefmt import parse_local

# A comma and the field after it: quoted up to the closing quote, or plain up to the next comma.
# A quote that is never closed is part of a plain field, so later fields keep their places.
_FIELD = ',("(?:[^"]|"")*"(?=,|\\z)|[^,]*)'

# '#key:value#' pairs; the lookahead leaves the closing '#' free to open the next pair.
TAG_PAIR = "#([^#:]+):([^#]*)(?=#)"


def csv_fields(line: Column) -> Column:
    """Split one CSV record; double-quoted fields keep their commas and lose their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike('^".*"\\z'),
            F.replace(F.regexp_extract(f, '^"(.*)"\\z', 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def stage_time(cell: Column) -> Column:
    """Local time written after the first '@' of a stage cell (up to any next '@'), trimmed."""
    text = F.trim(F.get(F.split(cell, "@", -1), 1))
    return parse_local(text)


def tag_pairs(name: Column) -> Column:
    """Array of ``struct(pos, tag_key, tag_value)`` for the '#key:value#' pairs of a name."""
    keys = F.regexp_extract_all(name, F.lit(TAG_PAIR), 1)
    values = F.regexp_extract_all(name, F.lit(TAG_PAIR), 2)
    return F.transform(
        F.arrays_zip(keys.alias("tag_key"), values.alias("tag_value")),
        lambda p, i: F.struct(i.alias("pos"), p["tag_key"].alias("tag_key"), p["tag_value"].alias("tag_value")),
    )
