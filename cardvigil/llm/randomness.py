"""Character Markov models in Spark SQL that distinguish random strings from identifiers."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    initcap,
    inline,
    instr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from cardvigil.llm.documents import take_bounded_sample, project, sanitize_text
from cardvigil.llm.spans import let

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CHARACTER_PATTERN = "[A-Za-z0-9+/_=-]"
# Weight of the character-class prior, in pseudocounts.
SMOOTHING = 200
# Cap on each bigram's contribution, so that a single rare bigram cannot decide the result.
MAX_LOG_RATIO = 4.0
MAX_SAMPLE_TEXTS = 1_000
MAX_SAMPLE_WORDS = 20_000

# Words that are common in identifiers, regardless of the language of the surrounding text.
CODE_WORDS = """
    abstract access account add address amount application array async balance batch buffer builder
    cache callback change check class client column config connection context controller copy count
    create current customer data default delete document download element error event exception
    execute factory field file find format function get group handler header http image import index
    input instance item job json key length list load log manager map max message method model
    module name network next node number object offset option output page parse path pool project
    property provider proxy query queue read request response result retry row schema search server
    service session set size source sql start state status stream string system table task test text
    thread timeout type update url user util value version view window worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Per ``ALPHABET`` bigram, the log ratio of P(second | first) in random vs. ordinary tokens."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a token of 2+ ``ALPHABET`` characters."""
        ratio_strings = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        )
        ratios = ratio_strings.cast("array<double>")
        return aggregate(
            _encode_bigrams(token),
            lit(0.0),
            lambda acc, bigram_id: acc + ratios[bigram_id],
        )


def _encode_bigrams(token: Column) -> Column:
    """Encode a token's character bigrams as integer ids."""

    def to_bigram_ids(char_ids: Column) -> Column:
        positions = sequence(lit(1), size(char_ids) - 1)
        return transform(
            positions, lambda i: char_ids[i - 1] * len(ALPHABET) + char_ids[i]
        )

    return let(
        transform(split(token, ""), lambda c: instr(lit(ALPHABET), c) - 1),
        to_bigram_ids,
    )


def _estimate_log_probabilities(counts: Counter) -> list[float]:
    """Estimate log P(second | first) for every bigram, smoothed with a character-class prior."""
    char_classes = [char_class for char_class in CHARACTER_CLASSES for _ in char_class]
    bigrams = [
        divmod(bigram_id, len(ALPHABET)) for bigram_id in range(len(ALPHABET) ** 2)
    ]
    first_char_counts = Counter()
    class_pair_counts = Counter()
    first_class_counts = Counter()
    for bigram_id, (first, second) in enumerate(bigrams):
        first_char_counts[first] += counts[bigram_id]
        first_class_counts[char_classes[first]] += counts[bigram_id]
        class_pair_counts[char_classes[first], char_classes[second]] += counts[
            bigram_id
        ]

    def estimate_probability(bigram_id: int, first: int, second: int) -> float:
        first_class = char_classes[first]
        second_class = char_classes[second]
        prior = (
            (class_pair_counts[first_class, second_class] + 1)
            / (first_class_counts[first_class] + len(CHARACTER_CLASSES))
            / len(second_class)
        )
        return (counts[bigram_id] + SMOOTHING * prior) / (
            first_char_counts[first] + SMOOTHING
        )

    return [
        math.log(estimate_probability(bigram_id, *char_ids))
        for bigram_id, char_ids in enumerate(bigrams)
    ]


def train(samples: DataFrame) -> RandomnessModel:
    """Fit the model by counting the bigrams of every ``sample``, by its boolean label ``random``.

    Rows with a null are ignored, and samples are split at characters outside the alphabet. Only
    the two 67 x 67 count tables are collected to the driver.
    """
    token = explode(regexp_extract_all("sample", lit(CHARACTER_PATTERN + "{2,}"), 0))
    tokens = samples.dropna(subset="random").select("random", token.alias("token"))
    bigrams = tokens.select(
        "random", explode(_encode_bigrams(col("token"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_id, count in (
        bigrams.groupBy("random", "pair").count().collect()
    ):
        counts[is_random][bigram_id] = count
    random_log_probs = _estimate_log_probabilities(counts[True])
    ordinary_log_probs = _estimate_log_probabilities(counts[False])
    ratios = (
        log_p - log_q for log_p, log_q in zip(random_log_probs, ordinary_log_probs)
    )
    return RandomnessModel(
        tuple(max(-MAX_LOG_RATIO, min(r, MAX_LOG_RATIO)) for r in ratios)
    )


def generate_labelled_samples(
    docs: DataFrame,
    text_column: str = "text",
    max_texts: int = MAX_SAMPLE_TEXTS,
    max_words: int = MAX_SAMPLE_WORDS,
) -> DataFrame:
    """Generate synthetic samples for ``train`` when no hand-labelled data is available.

    Ordinary samples combine up to ``max_words`` words from ``max_texts`` texts with ``CODE_WORDS``,
    in common naming styles. Random samples are digests in the encodings commonly used for keys.
    """
    texts = take_bounded_sample(
        project(docs, text=sanitize_text(text_column)), max_texts
    )
    word_matches = regexp_extract_all(lower("text"), lit("[a-z]{2,24}"), 0)
    corpus_words = texts.select(
        explode(array_distinct(word_matches)).alias("word")
    ).distinct()
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    words = corpus_words.orderBy(xxhash64("word")).limit(max_words)
    words = words.union(docs.sparkSession.range(1).select(explode(code_words)))

    def hash_word(salt: int, num_buckets: int) -> Column:
        return pmod(xxhash64("word", lit(salt)), lit(num_buckets)).cast("int")

    word = col("word")
    number = hash_word(0, 3000).cast("string")
    parts = (
        code_words[hash_word(1, len(CODE_WORDS))],
        word,
        code_words[hash_word(2, len(CODE_WORDS))],
    )
    ordinary_samples = [
        word,
        upper(word),
        concat(parts[0], *map(initcap, parts[1:])),
        concat(initcap(parts[0]), substring(number, 1, 2), *map(initcap, parts[1:])),
        concat_ws(
            "=", parts[0], concat_ws("+", word, concat(hash_word(6, 10), parts[2]))
        ),
        repeat(
            lit(list(CHARACTER_CLASSES[-1]))[hash_word(7, len(CHARACTER_CLASSES[-1]))],
            4,
        ),
        concat_ws("_", *parts, number),
        upper(concat_ws("_", *parts)),
        concat_ws("-", number, hash_word(3, 13), hash_word(4, 32), *parts),
        concat_ws("/", *parts, hash_word(5, 10**9), initcap(word)),
    ]
    digest = sha2(word, 256)
    base64 = substring(F.base64(unhex(digest)), 1, 32)
    base36 = concat(*[conv(substring(digest, start, 15), 16, 36) for start in (1, 16)])
    hexadecimal = substring(digest, 33, 24)
    random_samples = [
        hexadecimal,
        upper(hexadecimal),
        base36,
        lower(base36),
        base64,
        translate(reverse(base64), "+/", "-_"),
    ]
    samples = [
        struct(sample.alias("sample"), lit(label).alias("random"))
        for label, group in ((False, ordinary_samples), (True, random_samples))
        for sample in group
    ]
    repartitioned = words.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return repartitioned.select(inline(array(*samples)))
