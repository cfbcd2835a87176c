import random

import pytest

from fleetlens.llm.repeated_passages import remove_repeated


def brute_force(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for k, d in enumerate(data):
        for at in range(len(d) - window + 1):
            seen.setdefault(d[at:at + window], []).append((k, at))
    covered = [bytearray(len(d)) for d in data]
    for places in seen.values():
        if len(places) > 1:
            for k, at in places:
                covered[k][at:at + window] = b"\1" * window
    rows = {}
    for k, (d, c) in enumerate(zip(data, covered)):
        spans = sum(now and not before for before, now in zip(b"\0" + c, c))
        rows[k] = (len(d), sum(c), spans, bytes(b for b, gone in zip(d, c) if not gone))
    return rows


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_kept_bytes_equal_brute_force(make_docs, seed):
    mixed = random.Random(seed)
    noise = lambda n: "".join(mixed.choices("abcdé \n", k=n))
    passage, other = noise(300), noise(90)
    texts = [None, "", "short", noise(500), noise(200) + passage + noise(50), passage, passage[20:250] + noise(40),
             passage[:99], "x" * 700, noise(100) + other + other + noise(10), "ab" * 200, noise(99), other * 3]
    texts += [texts[3], noise(30) + passage[100:210] + passage[50:160]] + [noise(20) + passage + noise(20) for _ in range(40)]
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in remove_repeated(make_docs(*texts), window=100).collect()}
    assert found == brute_force(texts, 100)


def test_passages_of_the_usual_length(make_docs):
    mixed = random.Random(8)
    noise = lambda n: "".join(mixed.choices("abcdefgh ", k=n))
    passage = noise(1500)
    cut = lambda: passage[mixed.randrange(700):][:mixed.randrange(380, 800)]
    texts = [noise(mixed.randrange(300)) + cut() + noise(mixed.randrange(300)) for _ in range(60)] + [passage[:399], passage[5:405]]
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated(make_docs(*texts)).collect()}
    assert found == brute_force(texts, 400)


def test_no_task_gathers_all_places_of_a_common_line(make_docs):
    plan = remove_repeated(make_docs("x" * 50, "y"), window=40)._jdf.queryExecution().toString()
    assert "FlatMapGroups" not in plan and "Window" not in plan


def test_no_documents(make_docs):
    assert remove_repeated(make_docs("x").limit(0)).count() == 0
