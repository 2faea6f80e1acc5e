"""Toxicity classification by compression distance, using two zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary (non-toxic) text; a text is closer to
the dictionary that compresses it better. Toxic documents consist mostly of ordinary words, which
affects both training and scoring:

- The toxic dictionary is trained on the most discriminative words of each toxic document. If
  trained on whole documents, the two dictionaries would differ mainly by noise.
- A window is compressed word by word, and savings below a calibrated threshold count as zero. If
  it were compressed as a whole, spurious matches among ordinary words would outweigh a toxic word.
  This also lets the window slide one word at a time while compressing each word only once.

A document is scored on the savings in its most toxic window, so a single passage is not diluted by
a long text. A logistic regression on those savings and the window length produces the score. It is
fitted on documents held out from dictionary training.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    first,
    least,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    when,
    xxhash64,
)

from hearthlake.llm.blocks import split_words, iter_text_blocks
from hearthlake.llm.tables import (
    id_and_text,
    sample_by_id,
    checkpoint_step,
    text_or_empty,
)
from hearthlake.operators.joins import null_safe_join

WINDOW_WORDS = 256
# Maximum words per dictionary. With the word length limit, this caps the broadcast model's size.
_DICTIONARY_WORDS = 4000
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]{1,40}")
# Keep up to this many words per toxic text, each with at least this share of its top G statistic.
_TOP_WORDS_PER_TEXT = 4
_MIN_SHARE_OF_BEST = 0.2
# Critical value of the G statistic at p = 0.01.
_MIN_EVIDENCE = 6.6
# Delimiters pad each word so that even short words reach zstandard's minimum match length.
_OPEN = bytes(range(1, 7))
_CLOSE = bytes(range(16, 22))
_THRESHOLDS = [percent / 100 for percent in range(40, 101, 5)]
# Frame overhead for data stored uncompressed, which is the worst case for output size.
_FRAME_BYTES = 5


class CompressionDictionary(NamedTuple):
    """A zstandard dictionary and the 90th-percentile compressed length of its training words."""

    content: bytes
    known_length: int


class ToxicityModel(NamedTuple):
    """The two dictionaries, the per-word savings threshold and the logistic coefficients."""

    toxic_dictionary: CompressionDictionary
    ordinary_dictionary: CompressionDictionary
    min_saving: float
    coefficients: tuple[float, float, float]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000
) -> ToxicityModel:
    """Train a toxicity model on the documents in `labels` (`doc_id` and `label`, 1 for toxic).

    At most `max_labelled` labels are used, sampled by id hash. Three quarters of the texts train
    the dictionaries and the rest calibrate the thresholds. Identical texts are deduplicated and
    take their majority label, with ties treated as non-toxic. Null ids and labels are ignored.
    A model trained without toxic examples never predicts toxic.
    """
    valid_labels = (
        labels.select(col("doc_id").cast("bigint"), "label").dropna().distinct()
    )
    examples = checkpoint_step(
        id_and_text(docs)
        .join(broadcast(sample_by_id(valid_labels, max_labelled)), "doc_id")
        .groupBy("text")
        .agg((avg("label") > 0.5).alias("is_toxic"))
        .withColumn("example", xxhash64("text"))
    )
    is_calibration = pmod("example", lit(4)) == 0
    toxic_dict, ordinary_dict = map(
        _train_dictionary, _select_training_words(examples.filter(~is_calibration))
    )
    savings_udf = _window_savings(
        docs.sparkSession, toxic_dict, ordinary_dict, _THRESHOLDS
    )
    calibration_set = examples.filter(is_calibration).select(
        "example", "is_toxic", savings_udf("text").alias("own")
    )
    calibration_set = (
        calibration_set.select("example", "is_toxic", "own.*")
        .toArrow()
        .sort_by("example")
    )
    return ToxicityModel(toxic_dict, ordinary_dict, *_calibrate(calibration_set))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1, higher is more toxic) and `predicted` (1 if score >= 0.5).

    Scores depend only on the full text, so identical texts get identical scores. Each input row
    produces one output row, so ids may be null or duplicated. A text with no savings under the
    toxic dictionary, such as a null or empty one, scores below 0.5. Empty input returns no rows.
    Other columns are ignored.
    """
    scored = docs.select("doc_id", _score(docs.sparkSession, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(_score(docs.sparkSession, model) < 0.5)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    dictionaries = model.toxic_dictionary, model.ordinary_dictionary
    features = _window_savings(spark, *dictionaries, [model.min_saving])(
        text_or_empty()
    )
    bias, saving_weight, length_weight = model.coefficients
    saving = features["savings"][0]
    logit = (
        bias
        + saving_weight * log1p(saving)
        + length_weight * log1p(features["n_words"])
    )
    # Cap the logit at zero savings, so length or the class prior alone cannot predict toxic.
    return 1 / (1 + exp(-when(saving > 0, logit).otherwise(least(logit, lit(-1.0)))))


def _select_training_words(examples: DataFrame) -> tuple[list[str], list[str]]:
    """Return the most discriminative toxic words and the most frequent ordinary words.

    Each toxic text contributes only its top-ranked words. This excludes harmless words that occur
    in a few toxic texts by chance, or in many near-duplicates of one toxic text.
    """

    @arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        word_lists = (
            list(set(_WORD.findall(text.as_py()))) for text in pc.utf8_lower(texts)
        )
        return pa.array(word_lists, pa.list_(pa.string()), size=len(texts))

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    n_toxic, n_total = examples.agg(count_if("is_toxic"), count("*")).first()
    toxic_prior = (n_toxic + 0.5) / (n_total + 1)
    occurrences = examples.select(
        "example", "is_toxic", explode(distinct_words("text")).alias("word")
    )
    counts = count_if("is_toxic").alias("toxic"), count_if(~col("is_toxic")).alias(
        "ordinary"
    )
    toxic_freq = col("toxic")
    ordinary_freq = col("ordinary")
    doc_freq = toxic_freq + ordinary_freq
    word_counts = checkpoint_step(
        occurrences.groupBy("word").agg(*counts).filter(doc_freq > 1)
    )

    # The odds of a text being toxic given the word must exceed ten times the prior odds.
    has_high_toxic_odds = (
        toxic_freq * (1 - toxic_prior) > 10 * ordinary_freq * toxic_prior
    )
    g_statistic = g_test_term(toxic_freq, toxic_prior * doc_freq) + g_test_term(
        ordinary_freq, (1 - toxic_prior) * doc_freq
    )
    candidates = word_counts.filter(
        has_high_toxic_odds & (g_statistic >= _MIN_EVIDENCE)
    )
    rank_order = desc("evidence"), "word"
    example_window = Window.partitionBy("example").orderBy(*rank_order)
    toxic_words = (
        null_safe_join(
            occurrences.filter("is_toxic"),
            candidates.withColumn("evidence", g_statistic),
            ["word"],
        )
        .withColumn("rank", row_number().over(example_window))
        .withColumn("share", col("evidence") / first("evidence").over(example_window))
        .filter(
            (col("rank") <= _TOP_WORDS_PER_TEXT) & (col("share") >= _MIN_SHARE_OF_BEST)
        )
        .select("word", "evidence")
        .distinct()
        .orderBy(*rank_order)
    )
    ordinary_words = word_counts.filter(~has_high_toxic_odds).orderBy(
        desc("ordinary"), "word"
    )
    toxic_rows = toxic_words.take(_DICTIONARY_WORDS)
    ordinary_rows = ordinary_words.take(_DICTIONARY_WORDS)
    return [row.word for row in toxic_rows], [row.word for row in ordinary_rows]


def _encode_with_delimiters(word: str) -> bytes:
    return _OPEN + word.encode() + _CLOSE


def _train_dictionary(words: list[str]) -> CompressionDictionary:
    """Train a dictionary sized to fit all words, or use them as raw content if too few to train."""
    # Sort by hash: alphabetical runs would unbalance zstandard's search tree and lose matches.
    samples = sorted(map(_encode_with_delimiters, words or [""]), key=zlib.crc32)
    content = b"".join(samples)
    if (size := len(content)) >= 1024:
        options = {"k": size, "d": 8, "split_point": 1.0, "dict_id": 1, "level": 19}
        content = zstandard.train_dictionary(2 * size, samples, **options).as_bytes()
    lengths = sorted(map(len, map(_compressor(content), samples)))
    return CompressionDictionary(content, lengths[len(lengths) * 9 // 10])


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Return a compression function with a thorough match search and minimal frame headers."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        compression_level=13,
        strategy=zstandard.STRATEGY_BTOPT,
        min_match=4,
        search_log=5,
        write_content_size=False,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


def _window_savings(
    spark: SparkSession,
    toxic_dict: CompressionDictionary,
    ordinary_dict: CompressionDictionary,
    thresholds: list[float],
) -> Callable[[Column | str], Column]:
    """Build a UDF returning `n_words` and per-threshold `savings` for a text's most toxic window.

    A word's distance from a dictionary is its compressed length in excess of `known_length`. Its
    saving is the relative reduction in distance from the ordinary to the toxic dictionary.
    """
    broadcast_dicts = spark.sparkContext.broadcast(
        (toxic_dict.content, ordinary_dict.content)
    )
    toxic_baseline = toxic_dict.known_length
    ordinary_baseline = ordinary_dict.known_length
    max_distance_ratio = 1 - min(thresholds) + 1e-9

    @arrow_udf("n_words bigint, savings array<double>")
    def compute_savings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_toxic, compress_ordinary = map(_compressor, broadcast_dicts.value)

        def compute_word_saving(encoded: bytes) -> float:
            toxic_distance = max(len(compress_toxic(encoded)) - toxic_baseline, 0)
            # Exit early: most words miss every threshold even at the worst-case ordinary distance.
            if toxic_distance > max_distance_ratio * (
                len(encoded) + _FRAME_BYTES - ordinary_baseline
            ):
                return 0.0
            ordinary_distance = len(compress_ordinary(encoded)) - ordinary_baseline
            return (
                1 - toxic_distance / ordinary_distance if ordinary_distance > 0 else 0.0
            )

        @lru_cache(maxsize=1 << 18)
        def compute_token_saving(token: str) -> float:
            words = _WORD.findall(token)
            if words == [token]:
                return compute_word_saving(_encode_with_delimiters(token))
            return max(map(compute_token_saving, words), default=0.0)

        for texts in batches:
            n_words, savings = [], []
            for block in iter_text_blocks([pa.record_batch({"text": texts})]):
                words = split_words(block["text"])
                word_savings = np.fromiter(
                    map(compute_token_saving, words.distinct.to_pylist()), np.float64
                )
                for text_savings in words.by_text(word_savings):
                    n_words.append(min(len(text_savings), WINDOW_WORDS))
                    savings.append(
                        [
                            _max_window_savings(text_savings, threshold)
                            for threshold in thresholds
                        ]
                    )
            columns = pa.array(n_words, pa.int64()), pa.array(
                savings, pa.list_(pa.float64())
            )
            yield pa.StructArray.from_arrays(columns, ["n_words", "savings"])

    return compute_savings


def _max_window_savings(savings: np.ndarray, threshold: float) -> float:
    """Return the largest sum of savings >= `threshold` in any `WINDOW_WORDS` consecutive words."""
    indices = np.flatnonzero(savings >= threshold)
    if not len(indices):
        return 0.0
    prefix_sums = np.concatenate([[0.0], np.cumsum(savings[indices])])
    return float(
        (
            prefix_sums[np.searchsorted(indices, indices + WINDOW_WORDS)]
            - prefix_sums[:-1]
        ).max()
    )


def _calibrate(calibration_set: pa.Table) -> tuple[float, tuple[float, float, float]]:
    """Return the threshold with the lowest logistic loss and its fitted coefficients."""
    is_toxic = calibration_set["is_toxic"].to_numpy().astype(float)
    if not is_toxic.any():
        return 1.0, (-math.log(len(is_toxic) + 2), 0.0, 0.0)
    savings_matrix = np.array(calibration_set["savings"].to_pylist())
    log_lengths = np.log1p(calibration_set["n_words"].to_numpy())
    fits = [
        _fit_logistic(
            np.column_stack([np.ones(len(savings)), np.log1p(savings), log_lengths]),
            is_toxic,
        )
        for savings in savings_matrix.T
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return _THRESHOLDS[best_index], fits[best_index][1]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, tuple]:
    """Fit a logistic regression with Newton's method and return its loss and weights.

    A small ridge penalty keeps the weights finite on perfectly separable data.
    """
    ridge = np.diag([0.01, 0.01, 1.0])
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (probabilities - labels) + ridge @ weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    logits = features @ weights
    loss = (
        np.sum(np.logaddexp(0, logits) - labels * logits)
        + weights @ ridge @ weights / 2
    )
    return float(loss), tuple(weights.tolist())
