import random
import re

from fleetlens.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def brute_force(texts, words, least):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_groups_equal_brute_force(make_docs):
    mixed = random.Random(3)
    word = lambda: "".join(mixed.choices("abcdefghé", k=5))
    texts = [None, "", " \t\n", "One two", "one  TWO", "one", "É x y z", "é x y z", "a b c d", "a b c d e"]
    for edits in (1, 3, 8):
        base = [word() for _ in range(120)]
        for _ in range(90 if edits == 3 else 10):
            copy = base[:]
            for _ in range(mixed.randint(0, edits)):
                copy[mixed.randrange(120)] = word()
            texts.append(" ".join(copy))
    texts += ["long " * 50_000, texts[-1], texts[-1]]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(make_docs(*texts)).collect()}
    assert found == brute_force(texts, 4, 80)


def test_one_of_each_group_stays(make_docs):
    docs = make_docs("a b c d e f", "A b c d e f", None, "g")
    kept = without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3] and kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_without_or_with_repeated_ids_count_one_by_one(spark):
    rows = [(None, "a b c d e f"), (None, "g h i j k l"), (None, None), (None, None), (7, "m n o p q r"),
            (7, "m n o p q r"), (7, "s t u v w x"), (8, "a b c d e f")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] or "" for r in kept) == ["", "", "a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x"]
