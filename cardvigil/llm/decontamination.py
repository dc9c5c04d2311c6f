"""Benchmark contamination detection in Spark SQL, robust to changed numbers, names and units.

Documents and benchmark items are normalised to *templates* in which those tokens become typed
placeholders, or *slots*. Sliding windows of template tokens are hashed and joined on the hash.
Matches that place an item at the same document offset form an *alignment*. An alignment is a leak
if it covers enough of the item and its slot substitutions are consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cardvigil.llm.documents import (
    DOCUMENT_KEY,
    attach,
    build_document_key,
    project,
    sanitize_text,
    make_temp_column_name,
)
from cardvigil.operators.bloom import prefilter_by_keys
from cardvigil.operators.skew import lookup_join
from cardvigil.storage.scratch import pin

NUMBER, NAME, UNIT, PRONOUN = SLOTS = ("<number>", "<name>", "<unit>", "<pronoun>")
# Matches words, numbers, and currency or percent signs next to a number.
TOKEN_PATTERN = (
    r"\p{L}[\p{L}\p{M}]*|[0-9]+(?:[.,][0-9]+){0,8}|[\p{Sc}%](?:(?=[0-9])|(?<=[0-9] ?.))"
)
CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of money, length, mass, volume, time and speed. Plurals ending in -s also match.
UNIT_NAMES = """
    dollar cent euro pound millimeter millimetre centimeter centimetre meter metre kilometer
    kilometre yard mile milligram gram kilogram ounce ton tonne milliliter millilitre liter litre
    gallon pint cup second minute hour day week month year degree
""".split()
UNIT_SYMBOLS = """
    $ € £ ¥ % percent inch inches foot feet mm cm km ft mg kg lb lbs oz ml mph kph
""".split()
# Pronouns that may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()

WINDOW_TOKENS = 8
MIN_FIXED_WORDS = 3
MIN_TOKENS = 13
MAX_BROADCAST_WINDOWS = 200_000
LEAK_COLUMNS = ("item_id", "matched_tokens", "reparameterised")


def _to_placeholder(word: Column, lowercase: Column) -> Column:
    units = [*UNIT_NAMES, *[f"{unit}s" for unit in UNIT_NAMES], *UNIT_SYMBOLS]
    return (
        when((word >= "0") & (word < ":") | lowercase.isin(NUMBER_WORDS), NUMBER)
        .when(lowercase.isin(units), UNIT)
        .when(lowercase.isin(PRONOUNS), PRONOUN)
        .when((word != lowercase) & word.rlike(CAPITALISED_PATTERN), NAME)
        .otherwise(lowercase)
    )


def _build_token_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Explode ``text`` into sliding windows with ``start``, ``hash``, ``words`` and ``template``."""
    keys = [name for name in texts.columns if name != "text"]
    tokens = texts.select(
        *keys, regexp_extract_all("text", lit(TOKEN_PATTERN), 0).alias("written")
    )
    tokens = tokens.withColumn("words", transform("written", lambda word: lower(word)))
    tokens = tokens.withColumn(
        "template", zip_with("written", "words", _to_placeholder)
    )
    length, start = size("template"), col("start")
    starts = when(length >= window_size, sequence(lit(0), length - window_size))
    return tokens.select(
        *keys, "words", "template", explode(starts).alias("start")
    ).select(
        *keys,
        start,
        length.alias("length"),
        xxhash64(*[col("template")[start + i] for i in range(window_size)]).alias(
            "hash"
        ),
        F.slice("words", start + 1, window_size).alias("words"),
        F.slice("template", start + 1, window_size).alias("template"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build the benchmark windows that contain enough non-placeholder words.

    Each item is also indexed in lowercase, since names are not detected in a single-case copy.
    """
    variants = array(sanitize_text("text"), lower(sanitize_text("text")))
    items = benchmark.select("item_id", explode(variants).alias("text"))
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    windows = _build_token_windows(
        items.withColumn("form", xxhash64("text")), window_size
    )
    n_fixed = size(F.filter("template", lambda token: ~token.isin(*SLOTS)))
    renames = {"start": "item_start", "length": "item_length", "words": "item_words"}
    return pin(
        windows.where(n_fixed >= MIN_FIXED_WORDS).withColumnsRenamed(renames), "items"
    )


def _join_matching_windows(
    windows: DataFrame, items: DataFrame, max_broadcast: int
) -> DataFrame:
    """Inner join document windows to benchmark item windows on their hash.

    The document windows are many times the size of the corpus, so a broadcast join or Bloom filter
    is used to avoid shuffling all of them.
    """
    if (count := items.count()) <= max_broadcast:
        return windows.join(broadcast(items), "hash")
    return lookup_join(
        prefilter_by_keys(windows, "hash", items.select("hash"), count),
        items,
        ["hash"],
        "inner",
    )


def _extract_substitutions() -> Column:
    """Return a ``(slot, old, new)`` struct for each name and unit in a matching window.

    Numbers are unconstrained because equal numbers within an item are usually a coincidence.
    """

    def build_substitution(slot: Column, index: Column) -> Column:
        old, new = col("item_words")[index], col("words")[index]
        old, new = (
            when(slot == UNIT, rtrim(v, lit("s"))).otherwise(v) for v in (old, new)
        )
        return struct(slot.alias("slot"), old.alias("old"), new.alias("new"))

    return F.filter(
        transform("template", build_substitution), lambda s: s.slot.isin(NAME, UNIT)
    )


def _is_one_to_one(substitutions: Column) -> Column:
    def count_distinct(field: str) -> Column:
        values = transform(substitutions, lambda s: concat(s.slot, s[field]))
        return size(array_distinct(values))

    return least(count_distinct("old"), count_distinct("new")) == size(substitutions)


def _count_covered_tokens(starts: Column, window_size: int) -> Column:
    """Count the distinct token positions covered by the windows beginning at ``starts``."""
    positions = transform(
        starts, lambda start: sequence(start, start + window_size - 1)
    )
    return size(array_distinct(flatten(positions)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark(item_id, text)`` item in a document.

    Each row has the document's ``id`` and ``fingerprint``, the ``item_id``, the token ``offset`` of
    the item's start, the ``matched_tokens`` count, and whether slots were ``reparameterised``.

    A leak must cover at least ``min_tokens`` tokens or half of the item. Verbatim windows always
    count. Windows with different slot values count only if names and units map one-to-one across
    the whole alignment. Case and punctuation are ignored. Items that are null or shorter than a
    window never match, and items with identical text are deduplicated to the smallest id.

    Benchmark windows are broadcast up to ``max_broadcast_windows``. Above that they are shuffled,
    along with the document windows that pass a bounded-size Bloom filter.
    """
    texts = project(
        docs,
        **build_document_key(id_column, text_column),
        text=sanitize_text(text_column),
    )
    windows = _build_token_windows(texts, window_size).drop("template", "length")
    matches = _join_matching_windows(
        windows, _build_benchmark_windows(benchmark, window_size), max_broadcast_windows
    )
    matches = matches.withColumn("offset", col("start") - col("item_start"))
    # Each collected set is bounded by the item length, regardless of duplicate rows.
    alignments = matches.groupBy(
        *DOCUMENT_KEY, "item_id", "form", "item_length", "offset"
    ).agg(
        collect_set("item_start").alias("starts"),
        collect_set(when(expr("words = item_words"), col("item_start"))).alias(
            "copied"
        ),
        array_distinct(flatten(collect_set(_extract_substitutions()))).alias(
            "substitutions"
        ),
    )
    is_consistent = _is_one_to_one(col("substitutions"))
    valid_starts = when(is_consistent, col("starts")).otherwise(col("copied"))
    scored = alignments.withColumn("counted", valid_starts).withColumns(
        {
            "matched_tokens": _count_covered_tokens(col("counted"), window_size),
            "reparameterised": size("counted") > size("copied"),
        }
    )
    is_leak = col("matched_tokens") >= least(lit(min_tokens), col("item_length") / 2)
    return (
        scored.where(is_leak)
        .groupBy(*DOCUMENT_KEY, "item_id", "offset")
        .agg(
            *[F.max(name).alias(name) for name in ("matched_tokens", "reparameterised")]
        )
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each document's full text and append a ``contaminated`` flag and its longest leak.

    The leak is reported as ``item_id``, ``matched_tokens`` and ``reparameterised``, with ties broken
    by smallest item id. Null and empty texts are never flagged. An empty benchmark flags nothing.
    """
    longest_leak = F.min(struct(-col("matched_tokens"), *LEAK_COLUMNS))
    leaks = find_leaks(docs, benchmark, id_column, text_column)
    leaks = leaks.groupBy(*DOCUMENT_KEY).agg(longest_leak.alias("leak"))
    leaks = leaks.select(*DOCUMENT_KEY, *[f"leak.{name}" for name in LEAK_COLUMNS])
    flagged = attach(docs, leaks, build_document_key(id_column, text_column))
    return flagged.withColumn("contaminated", isnotnull("matched_tokens"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    flag_column = make_temp_column_name()
    leaks = (
        find_leaks(docs, benchmark, id_column, text_column)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    flags = pin(leaks.withColumn(flag_column, lit(True)), "leaks")
    return (
        attach(docs, flags, build_document_key(id_column, text_column))
        .where(isnull(flag_column))
        .drop(flag_column)
    )
