"""Toxicity scoring with subsequence-kernel SVMs trained on labelled sentences.

Scores are max-pooled over the parts of a sentence and the sentences of a document, so clean text
cannot dilute an insult. That makes training a multiple-instance problem (Andrews et al.,
"Support vector machines for multiple-instance learning", 2002): every instance in a clean sentence
is a negative, and each toxic sentence supplies one positive, its *witness*. Training alternates
between mining witnesses and hard negatives on the cluster and fitting a small SVM.

The word classifier uses words as instances, including those split by punctuation or spelled out
with spaces, and distinguishes insults from similarly spelled words. The window classifier uses all
sliding windows of a sentence (``toxic_windows``), so it detects abusive phrases made of harmless
words, and insults that are concatenated with other words or obfuscated by inserted letters.
"""

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    split,
    xxhash64,
)

from pulselake.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    text_or_empty,
)
from pulselake.llm.string_kernel import MAX_SPAN, KernelMachine
from pulselake.llm.toxic_windows import (
    NO_EVIDENCE_SCORE,
    WindowConfig,
    fit_window_classifier,
)
from pulselake.llm.window_kernel import WindowMachine
from pulselake.llm.words import WordCache, Words, vocabulary_indices
from pulselake.plans.reuse import checkpointed

DOCUMENTS_PER_LABEL = 10_000

_SENTENCE_END = r"(?<=\S\S[.!?])\s+|\n"
_MISSPELLINGS = 4
_COST = 30.0
_MISSPELLING_COST = 3.0

WordScorer = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class WordConfig:
    """Tokenization settings and training limits for the word classifier.

    Attributes:
        max_span: Maximum number of bytes that a subsequence may span.
        piece_characters: Chunk size for long runs without whitespace. Must not exceed 1000.
        telling_words: Number of candidate witnesses in the first pass, ranked by odds.
        max_witnesses: Maximum number of positive words passed to the solver.
        negatives_per_pass: Number of highest-scoring clean words added in each pass.
        landmarks: Number of Nyström landmarks.
        passes: Number of training passes over all sentences.
    """

    max_span: int = MAX_SPAN
    piece_characters: int = 200
    telling_words: int = 20_000
    max_witnesses: int = 1_000
    negatives_per_pass: int = 2_500
    landmarks: int = 640
    passes: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The word and window classifiers trained by ``fit_toxicity``."""

    words: KernelMachine
    windows: WindowMachine
    rule: WordConfig


def score_toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Return a toxicity score between 0 and 1, where 0.5 is either classifier's decision boundary.

    A text containing a toxic word gets that word's score. Null texts and texts without words score
    close to 0. Long texts are not truncated, and repeating a text gives a similar score. No other
    column is read or referenced.
    """

    def make_batch_scorer() -> Callable[[pa.Array], pa.Array]:
        find_most_toxic = _make_toxic_word_finder(model.words.scorer(), model.rule)

        def score_batch(texts: pa.Array) -> pa.Array:
            word_margins = (
                find_most_toxic(texts).field("score").to_numpy(zero_copy_only=False)
            )
            window_margins, _ = model.windows.worst(
                *model.windows.kernel.symbols(texts)
            )
            margins = np.where(
                word_margins < 0, np.maximum(word_margins, window_margins), word_margins
            )
            return pa.array(
                (1 + np.tanh(np.nan_to_num(margins, nan=NO_EVIDENCE_SCORE))) / 2
            )

        return score_batch

    return map_texts(make_batch_scorer, "double", text)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving all columns unchanged."""
    return docs.filter(score_toxicity(model, text_column) < threshold)


def label_sentences(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    config: WordConfig = WordConfig(),
) -> DataFrame:
    """Derive distinct labelled sentences (``text``, ``toxic``) from document-level labels.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most
    ``documents_per_label`` ids per label are sampled by hash. Null ids and labels are ignored, and
    an id with both labels is treated as toxic.

    All sentences of a clean document are labelled clean. For a toxic document, only the sentences
    that best explain its label are returned: those containing a word whose toxicity odds exceed a
    third of the highest odds in the document.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean_labels, toxic_labels = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(documents_per_label)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", text_or_empty("text").alias("text"))
    sample = checkpointed(
        sample.join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
    )
    sentence = explode(split("text", _SENTENCE_END)).alias("text")
    make_scorer = _make_odds_scorer(
        _word_counts(sample.select(sentence, "toxic").distinct(), config), config
    )
    # Score in two stages: two Python UDFs in one stage would double each executor's workers.
    scored_docs = sample.filter("toxic = 1").withColumn(
        "best", _most_toxic_word(make_scorer, "text", config)["score"]
    )
    toxic_sentences = (
        checkpointed(scored_docs)
        .select(sentence, "toxic", "best")
        .filter(
            3 * _most_toxic_word(make_scorer, "text", config)["score"] > col("best")
        )
    )
    clean_sentences = sample.filter("toxic = 0").select(sentence, "toxic")
    return clean_sentences.union(toxic_sentences.drop("best")).distinct()


def fit_toxicity(
    sentences: DataFrame,
    config: WordConfig = WordConfig(),
    window_rule: WindowConfig = WindowConfig(),
) -> ToxicityModel:
    """Fit both classifiers on any number of sentences with ``text`` and ``toxic`` (0 or 1).

    Rows with a null label are ignored, and witness ties go to the first instance in the sentence.
    With no toxic sentences (e.g. an empty table), the model classifies everything as clean. Warns
    if there are toxic sentences but neither classifier can separate them from the clean ones.
    """
    sentences = checkpointed(
        sentences.select("text", col("toxic").cast("int")).dropna()
    )
    word_classifier = _fit_word_classifier(sentences, config)
    has_toxic_word = (
        _most_toxic_word(word_classifier.scorer, "text", config)["score"] >= 0
    ).eqNullSafe(True)
    false_negatives = checkpointed(
        sentences.filter("toxic = 1").filter(~has_toxic_word)
    )
    return ToxicityModel(
        word_classifier,
        fit_window_classifier(sentences, false_negatives, window_rule),
        config,
    )


def _fit_word_classifier(sentences: DataFrame, config: WordConfig) -> KernelMachine:
    counts = checkpointed(_word_counts(sentences, config))
    model = KernelMachine((), np.empty(0, np.int64), np.empty(0), NO_EVIDENCE_SCORE)
    make_scorer = _make_odds_scorer(counts, config)
    difficulty = col("clean")
    negatives = {}
    for _ in range(config.passes):
        positives = _select_witness_words(sentences, counts, make_scorer, config)
        if not positives:
            break
        clean_words = counts.filter("clean >= toxic").withColumn(
            "difficulty", difficulty
        )
        hard_negatives = _top_words(
            clean_words, "difficulty", config.negatives_per_pass
        ).to_pydict()
        negatives.update(zip(hard_negatives["word"], hard_negatives["clean"]))
        model = _fit_words(positives, negatives, config, model)
        make_scorer = model.scorer
        difficulty = _most_toxic_word(model.scorer, "word", config)["score"]
    return model


def _select_witness_words(
    sentences: DataFrame,
    counts: DataFrame,
    make_scorer: Callable[[], WordScorer],
    config: WordConfig,
) -> list[str]:
    """Return the top-scoring words of toxic sentences, most frequent first.

    A witness must score highest in at least two toxic sentences, and that count must exceed the
    number of clean sentences containing it.
    """
    word = _most_toxic_word(make_scorer, "text", config)["word"]
    top_words = sentences.filter("toxic = 1").select(word.alias("word"))
    candidates = top_words.groupBy("word").count().join(counts.hint("merge"), "word")
    witnesses = candidates.filter("count >= 2 and count > clean")
    return _top_words(witnesses, "count", config.max_witnesses)["word"].to_pylist()


def _fit_words(
    positives: Sequence[str],
    clean_counts: dict[str, int],
    config: WordConfig,
    previous_model: KernelMachine,
) -> KernelMachine:
    """Fit an SVM on the given words, augmenting the positives with single-letter insertions.

    The landmarks are the most frequent positives and the negatives that ``previous_model`` scores
    highest. The misclassification cost of a clean word grows with its frequency.
    """
    rng = random.Random(0)
    negatives = list(clean_counts)
    misspelled = [
        word[:pos] + rng.choice([word[pos], rng.choice(ascii_lowercase)]) + word[pos:]
        for word in positives
        for pos in rng.sample(range(1, len(word)), min(_MISSPELLINGS, len(word) - 1))
    ]
    hardest_first = np.argsort(
        -previous_model.scorer()(pa.array(negatives, pa.string())), kind="stable"
    )
    landmark_candidates = [
        *positives[: config.landmarks // 2],
        *(negatives[row] for row in hardest_first),
    ]
    positive_costs = [_COST] * len(positives) + [_MISSPELLING_COST] * len(misspelled)
    return KernelMachine.fit(
        [*positives, *misspelled, *negatives],
        np.repeat([True, False], [len(positive_costs), len(negatives)]),
        np.append(positive_costs, _COST * (1 + np.log(list(clean_counts.values())))),
        landmark_candidates[: config.landmarks],
        config.max_span,
    )


def _word_counts(sentences: DataFrame, config: WordConfig) -> DataFrame:
    """Count the ``toxic`` and ``clean`` sentences that contain each word."""

    def extract_words(texts: pa.Array) -> pa.Array:
        vocabulary, codes, offsets = _tokenize(texts, config)
        return to_list_array(vocabulary.take(codes), offsets)

    tokenized = sentences.withColumn(
        "words", map_texts(lambda: extract_words, "array<string>", "text")
    )
    return (
        tokenized.select(explode(array_distinct("words")).alias("word"), "toxic")
        .groupBy("word")
        .agg(F.sum(1 - col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _make_odds_scorer(
    counts: DataFrame, config: WordConfig
) -> Callable[[], WordScorer]:
    """Return a factory for a scorer based on each word's smoothed toxic-to-clean odds."""
    odds = counts.filter("toxic >= 2").withColumn(
        "odds", col("toxic") / (col("clean") + 1)
    )
    top_words = _top_words(odds, "odds", config.telling_words)
    words = top_words["word"].combine_chunks()
    scores = np.append(top_words["odds"].to_numpy(), 0.0)
    return lambda: lambda vocabulary: scores[vocabulary_indices(vocabulary, words)]


def _top_words(words: DataFrame, sort_column: str, limit: int) -> pa.Table:
    return words.orderBy(desc(sort_column), "word").limit(limit).toArrow()


def _most_toxic_word(
    make_scorer: Callable[[], WordScorer], text: Column | str, config: WordConfig
) -> Column:
    """Return a struct of the top ``word`` and its ``score``; both are null if there are no words."""
    return_type = "struct<word:string,score:double>"
    return map_texts(
        lambda: _make_toxic_word_finder(make_scorer(), config), return_type, text
    )


def _make_toxic_word_finder(
    scorer: WordScorer, config: WordConfig
) -> Callable[[pa.Array], pa.StructArray]:
    cached_scorer = WordCache(lambda words: pa.array(scorer(words), pa.float64()))

    def find_most_toxic(texts: pa.Array) -> pa.StructArray:
        vocabulary, codes, offsets = _tokenize(texts, config)
        scores = cached_scorer(vocabulary)
        token_scores = scores.to_numpy()[codes]
        token_counts = np.diff(offsets)
        starts = offsets[:-1][token_counts > 0]
        max_scores = np.repeat(
            np.maximum.reduceat(token_scores, starts), token_counts[token_counts > 0]
        )
        max_positions = np.flatnonzero(token_scores == max_scores)
        top_codes = np.zeros(len(texts), np.int64)
        top_codes[token_counts > 0] = codes[
            max_positions[np.searchsorted(max_positions, starts)]
        ]
        top_codes = pa.array(top_codes, mask=token_counts == 0)
        return to_struct_array(
            word=vocabulary.take(top_codes), score=scores.take(top_codes)
        )

    return find_most_toxic


def _tokenize(
    texts: pa.Array, config: WordConfig
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into a vocabulary, dictionary codes and each text's offset into the codes.

    The tokens are the lowercased words, plus each run of fragments concatenated into one word.
    Fragments are single characters, or words separated by one punctuation mark. Long runs without
    whitespace are split into chunks to bound the kernel's memory use per token.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", "."
    )
    words = Words(
        pc.replace_substring_regex(texts, rf"\S{{{config.piece_characters}}}", r"\0 ")
    )
    is_single_char = words.ends - words.starts == 1
    is_punctuation_gap = (words.starts[1:] - words.ends[:-1] == 1) & (
        words.data[words.ends[:-1]] > 32
    )
    continues_run = np.zeros(len(words.codes) + 1, bool)
    continues_run[1:-1] = is_punctuation_gap | (
        is_single_char[1:] & is_single_char[:-1]
    )
    continues_run[words.offsets] = False
    run_starts = np.flatnonzero(~continues_run[:-1] & continues_run[1:])
    run_lengths = (
        np.flatnonzero(continues_run[:-1] & ~continues_run[1:]) + 1 - run_starts
    )
    fragments = to_list_array(
        words.vocabulary.take(words.codes[concat_ranges(run_starts, run_lengths)]),
        lengths_to_offsets(run_lengths),
    )
    vocabulary = pa.concat_arrays([words.vocabulary, pc.binary_join(fragments, "")])
    codes = np.insert(
        words.codes, run_starts, len(words.vocabulary) + np.arange(len(run_starts))
    )
    return vocabulary, codes, words.offsets + np.searchsorted(run_starts, words.offsets)
