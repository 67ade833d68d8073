"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled as a suffix automaton of its training text. A document is parsed greedily
into the longest phrases that occur in that text; fewer phrases mean lower cross entropy under that
language. Texts are normalized to lower-case UTF-8, with ASCII digits and symbols mapped to spaces.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import chunk_by_weight
from skyledger.llm.frames import null_to_empty, use_small_batches
from skyledger.runtime import materialize

UNDETERMINED = "und"

# Texts are parsed in segments of this many bytes, vectorized across all segments in a batch.
SEGMENT_LENGTH = 512
_PASSAGE_CHARS = 256
_BYTES_PER_CHUNK = 8 * 2**20
_MAX_MODEL_BYTES = 512 * 2**20
# A phrase is encoded as an offset into the training text plus a length of this many bits.
_LENGTH_BITS = 8
_KEEP_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_PADDING, _UNSEEN = 0, 1


def train_language_model(
    docs: DataFrame, passages_per_language: int = 256
) -> DataFrame:
    """Train on `docs` (text, lang), returning one row of suffix automaton edges per language.

    The training sample is bounded. For each language, `passages_per_language` documents are sampled
    by text hash and split into 256-character passages, which are then sampled to the same limit.
    Rows with no label or no letters are ignored, and passages are deduplicated. The resulting table
    can be persisted.
    """

    def sample_per_language(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
        ranked = df.distinct().withColumn("number", row_number)
        return ranked.filter(F.col("number") <= passages_per_language).drop("number")

    labelled = docs.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("hash")
    )
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Sample on the hashes without the text; each task shuffles only its lowest hashes.
    sampled = materialize(sample_per_language(valid_docs.drop("text")))
    chunks = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages = labelled.join(sampled, sampled.columns).select(
        "lang", F.explode(chunks).alias("text")
    )
    by_language = sample_per_language(
        passages.withColumn("hash", F.xxhash64("text"))
    ).groupBy("lang")
    return materialize(
        by_language.applyInArrow(_learn, "lang string, size long, edges binary")
    )


def predict_language(model: DataFrame, text: Column | str = "text") -> Column:
    """Predict the language of each full text as a struct of `lang_pred`, `score` and `fit`.

    `score` is the best language's relative saving in bits over the second best (1 if there is
    none). `fit` is the fraction of the text that extends a phrase in the best language. Both range
    from 0 to 1. Ties resolve to the first label in code point order. Null texts and texts without
    letters get "und" with 0 for both, as do all texts if the model is empty. The model is broadcast
    after a size check.
    """
    if (model.agg(F.sum(F.octet_length("edges"))).first()[0] or 0) > _MAX_MODEL_BYTES:
        raise ValueError(
            "the language model is too large; learn from fewer passages per language"
        )
    use_small_batches(model.sparkSession)
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        sorted(map(tuple, model.collect()))
    )

    @F.arrow_udf("lang_pred string, score double, fit double")
    def predict(texts: pa.Array) -> pa.Array:
        models = [_LanguageModel(*row) for row in broadcast_model.value]
        chunks = chunk_by_weight(
            np.asarray(pc.binary_length(texts)) + SEGMENT_LENGTH, _BYTES_PER_CHUNK
        )
        return pa.concat_arrays([_predict(texts[chunk], models) for chunk in chunks])

    return predict(null_to_empty(text))


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Return doc_id and the `predict_language` fields for every row, including duplicates."""
    return docs.select("doc_id", predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_known_languages(
    docs: DataFrame, model: DataFrame, min_score: float = 0.1, min_fit: float = 0.3
) -> DataFrame:
    """Filter `docs` to rows confidently identified as one of the model's languages.

    Drops texts with no letters, texts that match two languages about equally well (low score), and
    texts that match none (low fit: about 0.8 is typical for prose, under 0.2 for an unseen script).
    """
    prediction = predict_language(model)
    return docs.filter(
        (prediction["score"] >= min_score) & (prediction["fit"] > min_fit)
    )


def normalize(text: str) -> bytes:
    """Return the words of `text` as lower-case UTF-8, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_KEEP_LETTERS).split(), b""]
    )


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton's transitions; paths from state 0 are the substrings."""
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = next_state = transitions[state][symbol]
        if length[next_state] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            length.append(length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == next_state:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def _learn(passages: pa.Table) -> pa.Table:
    text = normalize(" ".join(sorted(passages["text"].to_pylist())))
    transitions = build_suffix_automaton(text)
    edges = np.array(
        [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ],
        "<i4",
    )
    return pa.table(
        {"lang": passages["lang"][:1], "size": [len(text)], "edges": [edges.tobytes()]}
    )


@dataclass(frozen=True)
class _LanguageModel:
    label: str
    size: int
    edges: bytes

    def count_phrases(self, segments: bytes) -> np.ndarray:
        """Count phrases per segment. Input is column-major: all first bytes, then second, etc."""
        codes, width, table = self._transition_table()
        steps = np.frombuffer(segments.translate(codes), np.uint8).reshape(
            SEGMENT_LENGTH, -1
        )
        state = np.zeros(steps.shape[1], np.int32)
        phrase_counts = np.zeros(steps.shape[1], np.int16)
        for symbols in steps:
            state = table.take(state + symbols)
            phrase_counts += state < width * width
        return phrase_counts

    def _transition_table(self) -> tuple[bytes, int, np.ndarray]:
        """Build a dense transition table, rebuilt per chunk so a task holds only one at a time.

        The automaton's rows are preceded by one row per symbol, representing a new phrase starting
        with that symbol. Missing transitions fall back to those rows. Entries are row offsets.
        """
        source, byte, target = np.frombuffer(self.edges, "<i4").reshape(-1, 3).T
        from_root = source == 0
        codes = np.full(256, _UNSEEN, np.uint8)
        codes[0], codes[byte[from_root]] = _PADDING, np.arange(from_root.sum()) + 2
        width = int(from_root.sum()) + 2
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
        )
        table[width + source, codes[byte]] = (width + target) * width
        table[:, _PADDING] = width * width
        table[codes[byte[from_root]]] = table[width + target[from_root]]
        return codes.tobytes(), width, table.ravel()


def _predict(texts: pa.Array, models: list[_LanguageModel]) -> pa.StructArray:
    texts = [
        normalize(text) if any(map(str.isalpha, text)) else b""
        for text in texts.to_pylist()
    ]
    row_indices = np.arange(len(texts))
    sizes = np.array([len(text) for text in texts])
    label = np.full(len(texts), UNDETERMINED, object)
    score, fit = np.zeros((2, len(texts)))
    if models and (non_empty := sizes > 0).any():
        padded = b"".join(text + bytes(-len(text) % SEGMENT_LENGTH) for text in texts)
        segments = (
            np.frombuffer(padded, np.uint8)
            .reshape(-1, SEGMENT_LENGTH)
            .T.copy()
            .tobytes()
        )
        text_idx = np.repeat(row_indices, -(-sizes // SEGMENT_LENGTH))
        counts = (model.count_phrases(segments) for model in models)
        phrase_counts = np.array(
            [np.bincount(text_idx, count, len(texts))[non_empty] for count in counts]
        )
        bits = phrase_counts * [
            [math.log2(model.size) + _LENGTH_BITS] for model in models
        ]
        best_idx = bits.argmin(axis=0)
        sorted_bits = np.sort(bits, axis=0)
        label[non_empty] = np.array([model.label for model in models], object)[best_idx]
        fit[non_empty] = (
            1
            - (phrase_counts[best_idx, np.arange(len(best_idx))] - 1) / sizes[non_empty]
        )
        score[non_empty] = 1 - sorted_bits[0] / sorted_bits[1] if len(models) > 1 else 1
    columns = [pa.array(label, pa.string()), score, fit]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "fit"])
