import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def build(rows, extra=()):
        made = [(i, t, None, "s", None if t is None else len(t)) for i, t in rows]
        df = spark.createDataFrame(made, SCHEMA)
        for name in extra:
            df = df.selectExpr("*", f"doc_id as `{name}`")
        return df

    return build
