"""The similarity join and connected groups against brute force."""

import random

import numpy as np

from tickerlens.llm.graphs import connected_groups, smallest_linked
from tickerlens.llm.ngram_join import TOKENS, runs_needed, similar_texts, smallest_alike


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    groups = {}
    for start in sorted(sets):
        waiting = [start]
        while waiting:
            i = waiting.pop()
            if i not in groups:
                groups[i] = start
                waiting += links[i]
    return {i: (groups[i], len(links[i])) for i in sets}


def test_join_matches_brute_force_on_large_groups_of_copies(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randint(0, 5000)}"
    base = [word() for _ in range(120)]
    rows = []
    for i in range(700):  # more near copies than one block holds
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(120)] = word()
        rows.append((i, " ".join(copy)))
    rows += [(1000 + i, " ".join(base[:60] + [word() for _ in range(60)])) for i in range(150)]  # one shared passage
    rows += [(2000 + i, " ".join(word() for _ in range(30))) for i in range(50)]
    rows += [(3000, ""), (3001, None), (3002, "..."), (3003, "one two"), (3004, "one two"), (3005, "one")]
    docs = spark.createDataFrame(rows, "doc long, body string")
    found = {r["doc"]: (r["class_id"], r["n_links"]) for r in similar_texts(docs, "doc", "body").collect()}
    assert found == expected([(i, (t or "").replace(".", "")) for i, t in rows])


class Counted(np.ndarray):
    """Tokens that note how many rows they are compared with."""

    compared = []

    def __eq__(self, other):
        self.compared.append(len(self))
        return np.asarray(self) == np.asarray(other)


def test_near_copies_are_not_all_compared_with_each_other():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 256, (3, TOKENS), dtype=np.uint8)
    for sides in (np.full(900, 2), rng.integers(0, 2, 900)):
        # One group of near copies; three groups, at most every two rows once; and rows linked only over others.
        for groups, changed, most in ((1, 0.05, 20 * 900), (3, 0.05, 450 * 900), (3, 0.3, 450 * 900)):
            tokens = np.where(rng.random((900, TOKENS)) < changed, rng.integers(0, 256, (900, TOKENS), dtype=np.uint8), base[np.arange(900) % groups])
            ids = rng.permutation(9000)[:900]
            meet = (sides[:, None] != sides[None, :]) | (sides[:, None] == 2)
            linked = np.stack([(tokens == row).sum(axis=1) for row in tokens]) >= 80
            Counted.compared.clear()
            found = smallest_alike(tokens.view(Counted), sides, ids, 80)
            assert (found == smallest_linked(linked & meet, ids)).all()
            assert 0 < sum(Counted.compared) < most
    assert smallest_alike(tokens[:1], sides[:1], ids[:1], 80).tolist() == ids[:1].tolist()


def test_empty_table_and_recall(spark):
    assert similar_texts(spark.createDataFrame([], "doc long, body string"), "doc", "body").count() == 0
    assert runs_needed(recall=0.999) > runs_needed(recall=0.9) >= 1


def test_connected_groups_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(40)] + [(101, 100), (100, 100)]
    found = dict(connected_groups(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
