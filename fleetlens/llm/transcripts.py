"""Turn free-form chat transcripts into turns with roles, rendered in one canonical form.

Transcripts mark their speakers in many ways, and not on every turn. A hidden Markov model reads a transcript line by
line: the speaker is hidden, and what shows is the marker word before the text, if any, the length of the line and
whether it asks something. Speakers change more readily after an empty line. The Viterbi path gives each line its
speaker, and neighbouring lines of a speaker form a turn; a marker always opens a new one.

The model is counted from transcripts with known speakers. A null or blank transcript has no turns; one without any
marker is divided by the other signs. Repeated rows are parsed alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: A word at the start of a line that something like a colon or a bracket sets off from the text.
MARKER = re.compile(r"^[\s#*<\[(|]*([^\W\d_]{1,16})[\s*|]*[:>\])]+[\s*]*")
SAMPLE_TRANSCRIPTS = 2_000
TURNS_TYPE = "array<struct<role:string,text:string>>"


def line_signs(text: str | None) -> list[tuple[str, str, str, bool]]:
    """For each line with text: marker word or '', what follows it, its shape, and whether an empty line precedes."""
    signs, gap = [], True
    for line in (text or "").split("\n"):
        if not line.strip():
            gap = True
            continue
        marker = MARKER.match(line)
        word, rest = (marker[1].lower(), line[marker.end():]) if marker else ("", line)
        signs.append((word, rest, f"{min(len(rest).bit_length(), 12)}{'?' if rest.rstrip().endswith('?') else ''}", gap))
        gap = False
    return signs


@dataclass
class SpeakerModel:
    """Log probabilities of speakers' first lines, changes, marker words and line shapes."""

    first: np.ndarray
    change: np.ndarray
    words: dict[str, np.ndarray]
    shapes: dict[str, np.ndarray]

    @classmethod
    def from_counts(cls, counts: dict[tuple[str, str, str], int]) -> SpeakerModel:
        """`counts` by (kind, role, value); kinds are first, after_gap, onward (value: next role), word and shape."""
        def table(kind: str, values: list[str]) -> np.ndarray:
            seen = np.array([[counts.get((kind, r, v), 0) + 0.1 for v in values] for r in ROLES])
            return np.log(seen / seen.sum(1, keepdims=True))

        first = np.array([counts.get(("first", r, ""), 0) + 0.1 for r in ROLES])
        by_kind = {kind: sorted({v for k, _, v in counts if k == kind}) for kind in ("word", "shape")}
        words, shapes = (dict(zip(values, table(kind, values).T)) for kind, values in by_kind.items())
        return cls(np.log(first / first.sum()), np.stack([table("onward", [*ROLES]), table("after_gap", [*ROLES])]),
                   words, shapes)

    def knows(self, word: str) -> bool:
        return bool(word) and word in self.words

    def speakers(self, signs: list[tuple[str, str, str, bool]]) -> list[str]:
        """The likeliest speaker of every line."""
        even = np.zeros(len(ROLES))
        best, came = self.first, []
        for k, (word, _, shape, gap) in enumerate(signs):
            if k:
                paths = best[:, None] + self.change[int(gap or self.knows(word))]
                came.append(paths.argmax(0))
                best = paths.max(0)
            best = best + self.words.get(word, self.words.get("", even)) + self.shapes.get(shape, even)
        path = [int(best.argmax())] if signs else []
        for back in reversed(came):
            path.append(int(back[path[-1]]))
        return [ROLES[r] for r in reversed(path)]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Turns of a transcript. Words that no speaker is known by stay in the text."""
        signs = line_signs(text)
        lines = [line for line in (text or "").split("\n") if line.strip()]
        found: list[dict[str, str]] = []
        for role, line, (word, rest, _, _) in zip(self.speakers(signs), lines, signs):
            said = rest if self.knows(word) else line
            if found and found[-1]["role"] == role and not self.knows(word):
                found[-1]["text"] += "\n" + said
            else:
                found.append({"role": role, "text": said})
        return found


def fit_speakers(labelled: DataFrame, sample_transcripts: int = SAMPLE_TRANSCRIPTS) -> SpeakerModel:
    """Count the model from at most `sample_transcripts` rows of (text, line_roles), one role per line with text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, roles in zip(batch.column("text").to_pylist(), batch.column("line_roles").to_pylist()):
                signs = line_signs(text)
                for k, ((word, _, shape, gap), role) in enumerate(zip(signs, roles or [])):
                    seen["word", role, word] += 1
                    seen["shape", role, shape] += 1
                    seen[("after_gap" if gap or word else "onward", roles[k - 1], role) if k else ("first", role, "")] += 1
        rows = [(*key, n) for key, n in seen.items()]
        names = ["kind", "role", "value", "count"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
            [(n, pa.string()) for n in names[:3]] + [("count", pa.int64())]))

    sample = labelled.select("text", "line_roles").orderBy(F.xxhash64("text")).limit(sample_transcripts)
    counts = (sample.mapInArrow(count, "kind string, role string, value string, count long")
              .where(F.col("role").isin(*ROLES)).groupBy("kind", "role", "value").agg(F.sum("count").alias("count")))
    common = counts.where("kind != 'word' OR count > 1 OR value = ''")
    return SpeakerModel.from_counts({(r["kind"], r["role"], r["value"]): r["count"] for r in common.collect()})


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Add `turns` (role and text) and `rendered`, the transcript in canonical form, to every row."""
    schema = transcripts.withColumn("turns", F.lit(None).cast(TURNS_TYPE)).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = pa.array([model.turns(text) for text in batch.column("text").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, turns], [*batch.schema.names, "turns"])

    said = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")))
    return transcripts.mapInArrow(parse, schema).withColumn("rendered", F.array_join(said, ""))
