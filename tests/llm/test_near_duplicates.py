import random

from quayside.llm import near_duplicates
from quayside.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tests.llm.conftest import prose


def exact_groups(rows, size, percent):
    """Smallest id that links between all pairs of sets reach, for each id."""
    sets = {}
    for number, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[number] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {number: number for number in sets}

    def top(number):
        while group[number] != number:
            number = group[number]
        return number
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {number: (len(sets[number]), top(number)) for number in sets}


def edited(text, draw, changes):
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 9)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(8)
    rows = [(k, prose(k, draw.randrange(1, 120))) for k in range(150)]
    for _ in range(250):  # copies, and copies of copies, from untouched to too far off
        number, text = rows[draw.randrange(len(rows))]
        rows.append((len(rows), edited(text, draw, draw.choice([0, 1, 1, 2, 4]))))
    large = prose(999, 400)
    rows += [(len(rows) + k, edited(large, draw, draw.randrange(12))) for k in range(200)]
    rows += [(9001, None), (9002, ""), (9003, " "), (9004, "Two Words"), (9005, "two  words"), (9006, "two")]
    draw.shuffle(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle=4).collect()
    assert {r.id: (r.n_shingles, r.group) for r in found} == exact_groups(rows, 4, 80) and len(found) == len(rows)


def groups_of(spark, rows):
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle=4).collect()
    return {r.id: (r.n_shingles, r.group) for r in found}


def test_near_copies_among_pages_of_one_template(spark):
    draw = random.Random(3)
    template = prose(500, 250)
    rows = [(k, f"{template} {prose(1000 + k, 45)}") for k in range(400)]  # about 0.7 similar to each other
    rows += [(2000 + k, edited(rows[k][1], draw, 5)) for k in range(0, 400, 10)]
    found = groups_of(spark, rows)
    assert found == exact_groups(rows, 4, 80)
    assert sum(found[2000 + k][1] == k for k in range(0, 400, 10)) > 35


def test_a_chain_of_revisions_is_one_group(spark):
    draw = random.Random(5)
    rows = [(0, prose(700, 200))]
    for k in range(1, 400):
        rows.append((k, edited(rows[-1][1], draw, 4)))
    assert groups_of(spark, rows) == exact_groups(rows, 4, 80)


def test_copies_of_outer_members_join_a_large_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 150)
    draw = random.Random(6)
    source = prose(800, 300)
    rows = [(k, edited(source, draw, draw.randrange(8))) for k in range(400)]
    rows += [(1000 + k, edited(rows[k][1], draw, 7)) for k in range(40)]
    assert groups_of(spark, rows) == exact_groups(rows, 4, 80)


def test_odd_rows(odd_docs, no_docs):
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 4, 6, 7, 8]
    assert without_near_duplicates(no_docs).count() == 0
