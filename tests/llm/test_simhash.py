import random

import pytest
import xxhash

from tests.conftest import data_dir
from tripwire.llm.components import connected_components
from tripwire.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, bits=3):
    """The smallest key reachable, for {key: code}."""
    label = {}
    for key in sorted(codes):
        if key not in label:
            todo, label[key] = [key], key
            while todo:
                at = todo.pop()
                for other in codes:
                    if other not in label and (codes[at] ^ codes[other]).bit_count() <= bits:
                        label[other] = key
                        todo.append(other)
    return label


def test_documents(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    codes = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    labels = plain_components(codes)
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        k: (f"{codes[k]:016x}", labels[k]) for k in codes}
    assert len(got) == len(codes) and len(set(labels.values())) < len(labels)


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_close_pairs_equal_brute_force(spark, bits):
    draw = random.Random(7)
    codes = {draw.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1, 1 << 63}
    for code in list(codes):
        for flips in range(1, 8):
            codes.add(code ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    df = spark.createDataFrame([(c,) for c in signed], "code long")
    got = {frozenset((r["a"], r["b"])) for r in close_pairs(df, bits).collect()}
    assert got == {frozenset((a, b)) for a in signed for b in signed
                   if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 40)] + [(5, 5), (None, 3), (7, 20), (41, 20)]
    random.Random(1).shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted([(i, 100) for i in range(100, 141)] + [(i, 7) for i in (7, *range(20, 40), 41)])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(spark):
    long = "word other third " * 60_000
    rows = [(None, "a b c", "x"), (None, "a b c", "x"), (9, "", "x"), (4, None, None), (8, " \n", "x"), (3, "A B\tC", "x"),
            (2, long, "x"), (1, long, "x"), (None, "lonely words here", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicates(df).collect()), key=repr)
    assert got == sorted([(None, 3), (None, 3), (9, 4), (4, 4), (8, 4), (3, 3), (2, 1), (1, 1), (None, None)], key=repr)
    assert near_duplicates(df.limit(0)).count() == 0
    assert fingerprint("one") == fingerprint(" ONE ") != 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, 1), (4, text + " w300", 2), (9, "quite another text", 3), (9, "quite another text", 3), (9, text, 4),
            (2, None, 5), (1, "", 6), (None, "a text without key", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id int")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["id"] for r in kept.collect()) == [2, 3, 6, 7]
    assert drop_near_duplicates(df.limit(0)).count() == 0
