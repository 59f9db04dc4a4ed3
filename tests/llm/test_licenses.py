import random

from loadlens.llm import licenses


def longest_run(words, end, sequences):
    """Length of the longest run of ``words`` up to ``end`` that stands in a sequence."""
    best = 0
    for s in sequences:
        for k in range(1, end + 2):
            part = words[end + 1 - k : end + 1]
            if any(s[i : i + k] == part for i in range(len(s) - k + 1)):
                best = max(best, k)
    return best


def test_automaton_gives_matching_statistics():
    rnd = random.Random(3)
    for _ in range(60):
        sequences = [[rnd.randrange(3) for _ in range(rnd.randrange(1, 9))] for _ in range(3)]
        phrases = [[rnd.randrange(3) for _ in range(2)]]
        machine = licenses.TemplateAutomaton(sequences, phrases)
        text = [rnd.randrange(4) for _ in range(20)]
        for k, (state, length) in enumerate(machine.stream(text)):
            assert length == longest_run(text, k, sequences + phrases)
            places = {(t, e) for t, s in enumerate(sequences) for e in range(len(s)) if length and s[max(0, e + 1 - length) : e + 1] == text[k + 1 - length : k + 1]}
            assert not length or set(machine.places[state]) == places
            ends = k >= 1 and text[k - 1 : k + 1] == phrases[0]
            assert any(n <= length for _, n in machine.phrases[state]) == ends


def test_phrases_and_labels(docs):
    notice = dict((label, text) for label, text in licenses.TEMPLATES)
    rows = [(1, "ALL rights-reserved! all rights reserved"), (2, "cc, by cc"), (3, None), (4, ""), (5, "x " * 50 + notice["bsd"].upper()),
            (6, notice["mpl-2.0"].replace("subject", "really subject")), (7, "all rights"), (7, "all rights")]
    found = {r.doc_id: r for r in licenses.scan_licenses(docs(rows, extra=["spans", "phrases"])).collect()}
    assert [tuple(p) for p in found[1].phrases] == [(0, "reserved"), (3, "reserved")] and found[1].n_words == 6
    assert [tuple(p) for p in found[2].phrases] == [(0, "cc-by")]
    assert found[3].n_words == found[4].n_words == 0 and not found[3].spans and not found[7].phrases
    best = max(found[5].spans, key=lambda s: s.cover)
    assert (best.label, best.start, best.cover) == ("bsd", 50, 1.0)
    assert max(found[6].spans, key=lambda s: s.cover).cover > 0.9
    assert licenses.scan_licenses(docs([])).count() == 0
