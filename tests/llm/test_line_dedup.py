from collections import defaultdict

from seedtopic.llm.line_dedup import drop_repeated_lines
from tests.llm.conftest import prose

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def brute_force(rows):
    """The text each row keeps."""
    homes = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            homes[key(line)].add(-1 if i is None else i)
    repeated = {k: max(ids) for k, ids in homes.items() if len(k) >= 40 and len(ids) >= 5}
    return {
        (i, text): "\n".join(x for x in (text or "").split("\n") if repeated.get(key(x), i if i is not None else -1) == (-1 if i is None else i))
        for i, text in rows
    }


def check(rows, frame):
    expected = brute_force(rows)
    found = drop_repeated_lines(frame).select("doc.*", "n_lines", "n_dropped").collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in found) == sorted((i if i is not None else -1, expected[i, t]) for i, t in rows)
    originals = {i: t for i, t in rows}
    for r in found:
        assert r.n_lines == (originals[r.doc_id] or "").count("\n") + 1
        assert r.n_lines - r.n_dropped == (r.text.count("\n") + 1 if r.n_dropped < r.n_lines else 0)
    return sum(r.n_dropped for r in found)


def test_same_texts_as_a_plain_count(table, odd_rows):
    notice, umlaut = "Subscribe to our weekly NEWSLETTER for more of this", "  Über uns: Ärzte, Öffnungszeiten und Anfahrt zur Praxis\t"
    rows = list(odd_rows)
    for k in range(60):
        parts = [prose(500 + k, 30), notice if k % 3 else notice.lower(), prose(600 + k, 150 * (k % 3))]
        parts += [notice] * (k % 2) + [umlaut] * (k % 10 == 0) + ["rare line that only four of the documents hold"] * (k < 4)
        rows.append((1000 + k, "\n".join(parts)))
    rows.append((1100, "\n".join(f"{x} {notice}" for x in range(300)) + "\n" + notice))
    assert check(rows, table(rows)) > 60


def test_ordered_path_alone(table, monkeypatch):
    """With few frequent hashes, repeated lines are found in the sorted partitions."""
    from seedtopic.llm import line_dedup

    monkeypatch.setattr(line_dedup, "FREQUENT", 1)
    lines = [f"a line of some length that is repeated, number {k}" for k in range(50)]
    rows = [(i, "\n".join(lines[(i * 7 + k) % 50] for k in range(i % 9))) for i in range(200)]
    assert check(rows, table(rows)) > 100


def test_ordered_path_counts_documents(table, monkeypatch):
    """A line that few documents hold stays, however often each of them repeats it."""
    from seedtopic.llm import line_dedup

    monkeypatch.setattr(line_dedup, "FREQUENT", 1)
    often = "the most frequent line of all, found in each of the documents"
    lines = [f"a line that stands several times in {n} documents" for n in range(1, 7)]
    rows = [(i, "\n".join([often] * 9 + [line for n, line in enumerate(lines, 1) if i < n for _ in range(4)])) for i in range(8)]
    assert check(rows, table(rows)) == 7 * 9 + 4 * 4 + 5 * 4


def test_no_rows(table):
    assert drop_repeated_lines(table([])).count() == 0
