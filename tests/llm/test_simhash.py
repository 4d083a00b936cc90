import random

import pytest
import xxhash

from eventide.llm import components, simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\t", " ")
             .replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest member of each fingerprint's group, by comparing all pairs."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if (a ^ b).bit_count() <= distance)
            changed |= low < root[a]
            root[a] = min(low, root[a])
    return root


@pytest.mark.parametrize("text", ["", None, "one", "Two words", "a b c", "A  b\tC d\ne Été a b c", "x y " * 500])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def near_prints(rng, centres, each, flips):
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        out.update(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))) for _ in range(each))
    return out


@pytest.mark.parametrize("plan", [None, [1, 1], [3, -1], [0, 2]])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, plan):
    prints = near_prints(random.Random(5), 20, 12, 4) | {0, 1, 7, 15, (1 << 64) - 1}
    if plan:
        halves = [range(32), range(32, 64)]
        monkeypatch.setattr(simhash, "bit_groups", lambda *_: [list(h) for h in halves])
        monkeypatch.setattr(simhash, "thresholds", lambda costs, distance: (0.0, plan))
    monkeypatch.setattr(simhash, "CROWD", 4)
    monkeypatch.setattr(simhash, "BLOCK", 5)
    table = spark.createDataFrame([(simhash.signed(p),) for p in prints], "print long")
    found = {r.node % (1 << 64): r.root for r in components.components(simhash.near_links(table)).collect()}
    want = groups(sorted(prints), 3)
    together = {}
    for p, root in want.items():
        together.setdefault(root, set()).add(found.get(p, simhash.signed(p)))
    assert all(len(roots) == 1 for roots in together.values())
    assert len({next(iter(r)) for r in together.values()}) == len(together)


def test_thresholds_take_the_cheapest_split():
    assert simhash.thresholds([[1, 50, 99, 99], [1, 2, 3, 99]], 3) == (4.0, [0, 2])
    assert simhash.thresholds([[90, 91, 92, 93], [1, 2, 3, 4]], 3) == (4, [-1, 3])


def test_near_copies_cover_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text.replace("word7 ", "other "), "x"), (9, text, None), (4, None, "x"), (2, "", "y"),
            (8, "something else entirely here", "z"), (8, "something else entirely here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    assert got[4].component_id == got[2].component_id == 2 and got[2].fingerprint == "0" * 16
    assert got[9].component_id == got[5].component_id
    assert (got[5].component_id == 3) == ((int(got[5].fingerprint, 16) ^ int(got[3].fingerprint, 16)).bit_count() <= 3)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got.values()}
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(-40, 40)] + [(100, 200), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.components(links).collect()}
    assert found == {**{i: -40 for i in range(-40, 41)}, 100: 100, 200: 100}
