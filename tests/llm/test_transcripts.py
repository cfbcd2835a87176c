from fleetlens.llm.transcripts import fit_speakers, parse_transcripts

# Chat lines below are made up for the test.
CHATS = [(f"User: can you help with {w}?\n\nAssistant: yes, {w} is quite simple to explain at some length.\n"
          f"First, look at {w} again and then go on.\n\nUser: thanks, and more?\n\nAssistant: more about {w} here, gladly.",
          ["user", "assistant", "assistant", "user", "assistant"]) for w in ("tea", "maps", "rain", "sums") * 5]


def test_roles_are_recovered_with_and_without_markers(spark):
    model = fit_speakers(spark.createDataFrame(CHATS, "text string, line_roles array<string>"))
    texts = ["User: can you help with ink?\n\nyes, ink is quite simple to explain at some length.\n\nUser: thanks: and more?",
             None, " \n ", "Assistant: hello"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    rows = {r["id"]: r for r in parse_transcripts(docs, model).collect()}
    assert [(t["role"], t["text"]) for t in rows[0]["turns"]] == [
        ("user", "can you help with ink?"), ("assistant", "yes, ink is quite simple to explain at some length."),
        ("user", "thanks: and more?")]
    assert rows[1]["turns"] == rows[2]["turns"] == [] and rows[1]["rendered"] == ""
    assert rows[3]["rendered"] == "<|assistant|>\nhello\n"


def test_no_transcripts(spark):
    empty = spark.createDataFrame([], "text string, line_roles array<string>")
    assert parse_transcripts(empty, fit_speakers(empty)).count() == 0
