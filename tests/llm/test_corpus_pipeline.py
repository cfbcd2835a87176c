"""The whole pipeline on documents with nulls, repeats, and columns named like those that its stages work with."""

import os

import corpus_pipeline
from tokenizers import Tokenizer

OWN = ["score", "lang_pred", "live", "spans", "block", "slot", "planned", "chunk", "inside", "place", "number", "source_name",
       "stream_slot", "row_key", "file_path", "document", "count"]


def test_sequences_decode_to_the_documents_that_stay(spark, tmp_path, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    words = {"en": "the old house near river has seven windows and green doors that nobody opens anymore",
             "de": "das alte Haus am Fluss hat sieben Fenster und grüne Türen die niemand mehr öffnet heute"}
    turned = lambda text, k: " ".join(text.split()[k % 14:] + text.split()[:k % 14] + [str(k)] + text.split()[::-1])
    rows = [(k, turned(words[lang], k // 2), lang, "ab"[k % 3 == 0]) for k in range(60) for lang in ["en", "de"][k % 2:][:1]]
    # The password is made up for the test.
    secret = "the house has password = hunter2hunter2 near the old green doors and windows"
    rows += [(3, rows[3][1], "de", "a"), (None, rows[4][1] + " again", None, None), (None, None, None, "a"), (70, "", "en", "a"),
             (71, "½ ² 12", "en", "a"), (72, secret, "en", "b")]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} int" for name in OWN)
    docs = spark.createDataFrame([(*row, *[7] * len(OWN)) for row in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    ids = [token for row in packed for token in row["ids"]]
    found, text = [], []
    for token in ids:
        if token == 2:
            found.append(tokenizer.decode(text))
            text = []
        else:
            text.append(token)
    kept = {row[1] for row in rows[:60]} | {secret.replace("hunter2hunter2", "*" * 14), secret.replace("password = hunter2hunter2", "*" * 25)}
    assert set(found) <= kept | {rows[4][1] + " again"} and len(found) == len(set(found))
    assert {72} | set(range(60)) - {4} <= {row["doc_id"] for row in packed}
    assert not {70, 71} & {row["doc_id"] for row in packed}
    assert all(len(row["ids"]) == row["length"] for row in packed)
