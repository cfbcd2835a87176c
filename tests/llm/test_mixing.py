from fractions import Fraction

from fleetlens.llm.mixing import fair_cycle, mix_sources, schedule, source_positions, whole_weights


def test_every_source_stays_within_one_block_of_its_share():
    weights = {"a": 333, "b": 200, "c": 200, "d": 117, "e": 49, "f": 1}
    cycle, total = fair_cycle(weights), sum(weights.values())
    assert sorted(slot for slots in cycle.values() for slot in slots) == list(range(total))
    for source, slots in cycle.items():
        taken = 0
        for slot in range(total):
            taken += slot in slots
            assert abs(taken - Fraction(weights[source] * (slot + 1), total)) < 1


def test_long_streams_keep_to_uneven_weights():
    sizes = {"large": 46_875, "rare": 40, **{f"s{k}": 5_469 for k in range(19)}}
    weights = {s: n ** 0.5 for s, n in sizes.items()} | {"rare": 0.0001}
    slots, total = schedule(sizes, whole_weights(weights)), sum(map(Fraction, weights.values()))
    assert sorted(slot for own in slots.values() for slot in own) == list(range(sum(sizes.values())))
    first_end = min(own[-1] for own in slots.values())
    for source, own in slots.items():
        share = Fraction(weights[source]) / total
        assert all(k - 1 < share * slot and share * (slot + 1) < k + 2
                   for k, slot in enumerate(own) if slot <= first_end)
        assert abs(sum(slot <= first_end for slot in own) - share * (first_end + 1)) < 1


def test_all_documents_are_placed_once_and_sources_alternate(make_docs):
    docs = make_docs(*[("t", "a")] * 60, *[("t", "b")] * 20, *[("t", None)] * 10)
    rows = source_positions(docs, {"a": 2, "b": 1, "(none)": 1}, block_rows=5).select("document.*", "block", "slot", "place").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(90))
    slots = {r["slot"]: r["source"] for r in rows}
    assert sorted(slots) == list(range(18))
    assert [slots[s] for s in range(4)].count("a") == 2
    assert {slots[s] for s in range(6, 18)} == {"a", "b"} and slots[17] == "a"
    assert len({(r["slot"], r["place"]) for r in rows}) == 90


def test_mixed_documents_keep_their_columns(make_docs):
    docs = make_docs("x", "x", None)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == 3
    assert mix_sources(docs.limit(0)).count() == 0
