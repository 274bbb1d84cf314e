import random

from tidemark.llm import decontaminate as dec


def plain_distance(item: str, text: str) -> int:
    """Edit distance of item to any part of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", "q", text[k] + "z"]) + text[k + 1 :]
    return text


def test_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc ", k=rng.randint(1, 90))) for _ in range(2))
        assert dec.least_distance(dec.symbol_masks(item), len(item), text) == plain_distance(item, text)


def test_all_passages_within_the_budget_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeiourstn", k=rng.randint(1, 9)))
    items = [" ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(25)]
    docs = []
    for n in range(120):
        item, text = rng.choice(items), [word() for _ in range(60)]
        text[30:30] = [edited(rng, item, rng.randint(0, int(len(item) * 0.07)))] if n % 3 else []
        docs.append((n, " ".join(text)))
    docs += [(500, None), (501, ""), (502, "¡" + items[0].upper().replace(" ", ",\n") + "!")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    want = {(d, i): x for d, t in docs for i, item in enumerate(items) if (x := plain_distance(item, dec.plain(t))) <= int(len(item) * dec.EDITS)}
    got = {(r.doc_id, r.item_id): r.distance for r in dec.contained_items(table, bench).collect()}
    assert got == want and (502, 0) in got
    assert {r.doc_id for r in dec.without_items(table, bench).collect()} == {d for d, _ in docs} - {d for d, _ in want}
    assert dec.contained_items(table, bench.limit(0)).count() == 0
    assert dec.contained_items(table.limit(0), bench).count() == 0
