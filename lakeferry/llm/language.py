"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split, left to right, into the longest phrases that occur in a language's reference text. The
predicted language is the one with the shortest description length: the phrase count times the bits to encode a phrase.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit, pmod

from lakeferry.functions.skew import broadcast_or_skew_join
from lakeferry.llm.arrays import runs, slice_batches, to_utf8_buffer
from lakeferry.llm.steps import id_and_text, rows_without, stored
from lakeferry.storage.shared import checkpoint_dataframe

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorized parsing. Each lane's start state is predicted from the
# preceding warm-up bytes.
LANE_BYTES = 256
WARMUP_BYTES = 48
# Phrases are not independent evidence, so it takes an advantage of this many bits to double a language's odds.
BITS_PER_DOUBLING = 8

# Budget two automaton states per reference byte, each with a four-byte transition for at least three symbols.
_MIN_MODEL_BYTES_PER_INPUT_BYTE = 24
_PADDING = 0
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class Automaton(NamedTuple):
    """The suffix automaton of one language's reference text, extended so that a mismatch starts the next phrase.

    ``moves[state, symbol]`` is the transition table. The first states, one per symbol, mark the start of a phrase with
    that symbol, so the number of visits to them is the phrase count. The last state is the initial and final state.
    """

    language: str
    symbols: bytes
    moves: np.ndarray
    bits_per_phrase: float

    def count_phrases(
        self, lanes: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each lane (column) of a byte matrix. A lane may continue the previous one.

        Two parses of the same text quickly synchronize on a phrase boundary, so a lane's predicted start state almost
        always matches the previous lane's end state. Mispredicted lanes are parsed again, so the counts are exact.
        """
        symbols = np.frombuffer(
            lanes.tobytes().translate(self.symbols), np.uint8
        ).reshape(lanes.shape)
        warmup_symbols = np.roll(symbols[-WARMUP_BYTES:], 1, axis=1) * is_continuation
        start_states, _ = self._walk_all(
            np.full(len(is_continuation), len(self.moves) - 1), warmup_symbols
        )
        end_states, phrase_counts = self._walk_all(start_states, symbols)
        for lane in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                lane < len(is_continuation)
                and is_continuation[lane]
                and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = self._walk_one(
                    int(start_states[lane]), symbols[:, lane].tolist()
                )
                lane += 1
        return phrase_counts

    def _walk_all(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = self.moves.ravel()
        num_symbols = self.moves.shape[1]
        phrase_counts = np.zeros(len(states), np.int32)
        for row in symbols:
            states = transitions.take(
                np.multiply(states, num_symbols, dtype=np.int64) + row
            )
            phrase_counts += states < num_symbols
        return states, phrase_counts

    def _walk_one(self, state: int, symbols: list[int]) -> tuple[int, int]:
        transitions = memoryview(self.moves.ravel())
        num_symbols = self.moves.shape[1]
        phrase_count = 0
        for symbol in symbols:
            state = transitions[state * num_symbols + symbol]
            phrase_count += state < num_symbols
        return state, phrase_count


def build_automaton(language: str, reference: bytes) -> Automaton:
    """Build the cross-parsing automaton for a language's reference text.

    Symbol 0 is lane padding, 1 represents any byte missing from the reference, and the rest are the reference's bytes.
    """
    alphabet = {
        byte: symbol_id for symbol_id, byte in enumerate(sorted(set(reference)), 2)
    }
    edges = _build_suffix_automaton(alphabet[byte] for byte in reference)
    num_symbols = len(alphabet) + 2
    initial_state = num_symbols + len(edges)

    transitions = np.tile(
        np.arange(num_symbols, dtype=np.min_scalar_type(initial_state)),
        (initial_state + 1, 1),
    )
    for state, targets in enumerate(edges, num_symbols):
        transitions[state, list(targets)] = [
            num_symbols + target for target in targets.values()
        ]
    for symbol, target in edges[0].items():
        transitions[symbol] = transitions[num_symbols + target]
    transitions[:, _PADDING] = initial_state
    symbol_table = bytes(
        _PADDING if byte == _PADDING else alphabet.get(byte, 1) for byte in range(256)
    )
    # A phrase is encoded as an offset into the reference, or as one of the 256 literal bytes.
    return Automaton(
        language, symbol_table, transitions, math.log2(len(reference) + 256)
    )


def _build_suffix_automaton(text: Iterable[int]) -> list[dict[int, int]]:
    """Build the suffix automaton of ``text`` incrementally and return each state's edges. State 0 is the root."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(state_edges: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        suffix_links[last] = suffix_links[target] = clone = add_state(
            dict(edges[target]), suffix_links[target], lengths[state] + 1
        )
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = suffix_links[state]
    return edges


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of non-letter ASCII into one space. Return the bytes and offsets."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    normalized = np.frombuffer(data.translate(_LETTER_TRANSLATION_TABLE), np.uint8)
    is_space = normalized == ord(" ")
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    drop_indices = np.flatnonzero(is_space & follows_space[:-1])
    return np.delete(normalized, drop_indices), offsets - drop_indices.searchsorted(
        offsets
    )


def train_language_models(
    docs_df: DataFrame,
    *,
    texts: int = 400,
    total_texts: int = 100_000,
    reference_bytes: int = 40_000,
    model_bytes: int = 256 << 20,
) -> list[Automaton]:
    """Train one automaton per ``lang`` value on a bounded sample of whole texts, and return them sorted by language.

    Rows with a null ``lang`` or no letters are ignored, and texts are deduplicated. Sampling is by content hash, so
    reruns are deterministic. The sample and model budgets are split evenly across languages, so more languages mean
    shorter reference texts.

    :param texts: maximum number of texts to sample per language.
    :param total_texts: maximum number of texts to sample across all languages, though each gets at least one.
    :param reference_bytes: maximum size of each reference text. Sampled texts are added shortest first while they
        fit. A text is only truncated if none fits whole.
    :param model_bytes: maximum combined size of the automata, which are broadcast.
    """
    if min(texts, total_texts, reference_bytes, model_bytes) < 1:
        raise ValueError("the bounds of the sample and of the model must be positive")
    labeled_df = docs_df.select(col("lang").cast("string"), col("text").cast("string"))
    num_languages = max(labeled_df.agg(count_distinct("lang")).first()[0], 1)
    num_buckets = min(texts, max(total_texts // num_languages, 1))
    model_budget = model_bytes // num_languages
    text_budget = min(
        reference_bytes, max(model_budget // _MIN_MODEL_BYTES_PER_INPUT_BYTE, 1)
    )
    valid_df = labeled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.selectExpr("*", "xxhash64(text) AS chance")
    keys_df = checkpoint_dataframe(
        # Sample one text per hash bucket. Bucketing also spreads a large language across groups, which limits skew.
        hashed_df.groupBy("lang", pmod("chance", lit(num_buckets)))
        .agg(
            expr("min(chance) AS chance"),
            expr("min_by(octet_length(text), chance) AS size"),
        )
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY lang ORDER BY size, chance) AS so_far"
        )
        .filter(f"so_far <= {text_budget} OR so_far = size")
        .select("lang", "chance")
    )
    sample_df = broadcast_or_skew_join(
        hashed_df, keys_df, ["lang", "chance"], "left_semi"
    ).selectExpr("lang", f"left(text, {text_budget})")
    texts_by_lang = defaultdict(list)
    for language, text in sample_df.distinct().collect():
        texts_by_lang[language].append(text)
    return [
        build_automaton(
            lang, _build_reference_text(texts_by_lang[lang], text_budget, model_budget)
        )
        for lang in sorted(texts_by_lang)
    ]


def _build_reference_text(
    texts: list[str], text_budget: int, model_budget: int
) -> bytes:
    """Concatenate normalized texts, shortest first, up to ``text_budget`` bytes.

    The length is also capped so that the resulting automaton takes at most ``model_budget`` bytes.
    """
    normalized, offsets = _normalize_texts(
        pa.array(
            [f"{text} " for text in sorted(texts, key=lambda text: (len(text), text))]
        )
    )
    num_symbols = len(np.unique(normalized)) + 2
    max_length = min(
        max(model_budget // (num_symbols * np.uint32().itemsize) - num_symbols - 1, 0)
        // 2,
        text_budget,
    )
    return normalized[: offsets[offsets <= max_length][-1] or max_length].tobytes()


def identify_languages(docs_df: DataFrame, model: list[Automaton]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, and the cross-entropy ``bits_per_byte`` per row.

    Every text is parsed in full, in one scan with no shuffle. Ties go to the first language by name, and a text in an
    unknown script scores 1 / the number of languages. Texts that are null or have no letters are labeled ``und`` with
    score 0 and null entropy, as are all texts if the model is empty. Null and duplicate ids pass through, and other
    columns are ignored. Very long texts need about ten bytes of memory per input byte.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in model]
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [Automaton(*fields) for fields in broadcast_model.value]
        labels = np.array(
            [*(automaton.language for automaton in automata), UNDETERMINED], object
        )
        for batch in slice_batches(batches, "text"):
            bits, text_lengths = _compute_description_lengths(batch["text"], automata)
            min_bits = bits.min(axis=0)
            is_classifiable = (
                pc.match_substring_regex(batch["text"], r"\pL")
                .fill_null(False)
                .to_numpy(False)
            )
            is_classifiable &= bool(automata)
            odds = np.exp2((min_bits - bits) / BITS_PER_DOUBLING)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(
                        labels[np.where(is_classifiable, bits.argmin(axis=0), -1)],
                        pa.string(),
                    ),
                    "score": np.where(is_classifiable, 1 / odds.sum(axis=0), 0.0),
                    "bits_per_byte": pa.array(
                        min_bits / np.maximum(text_lengths, 1), mask=~is_classifiable
                    ),
                }
            )

    return id_and_text(docs_df).mapInArrow(
        predict_batches,
        "doc_id long, lang_pred string, score double, bits_per_byte double",
    )


def _compute_description_lengths(
    texts: pa.Array, automata: list[Automaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the description length in bits per language (row) and text (column), and the normalized text lengths."""
    normalized, offsets = _normalize_texts(texts)
    text_lengths = np.diff(offsets)
    lane_counts = -(-text_lengths // LANE_BYTES)
    text_indices, lane_positions = runs(lane_counts)
    padded = np.insert(
        normalized,
        np.repeat(offsets[1:], lane_counts * LANE_BYTES - text_lengths),
        _PADDING,
    )
    lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
    bits = np.zeros((max(len(automata), 1), len(texts)))
    for row, automaton in enumerate(automata):
        phrase_counts = np.bincount(
            text_indices, automaton.count_phrases(lanes, lane_positions > 0), len(texts)
        )
        bits[row] = phrase_counts * automaton.bits_per_phrase
    return bits, text_lengths


def filter_by_language_score(
    docs_df: DataFrame, model: list[Automaton], *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs_df`` whose language score exceeds ``min_score``, preserving all columns.

    ``und`` rows are always dropped. By default, so are texts where no language is more likely than all others combined.
    Rows with a null id are kept because they cannot be joined to a prediction. If the model is empty, only texts that
    are null or have no letters are dropped, so an unlabeled corpus is not filtered out entirely.
    """
    if not model:
        return rows_without(
            docs_df,
            id_and_text(docs_df).filter(~coalesce("text", lit("")).rlike(r"\p{L}")),
        )
    return rows_without(
        docs_df,
        stored(identify_languages(docs_df, model).filter(col("score") <= min_score)),
    )
