"""Detect benchmark items in documents, even with changed numbers, names and units. Uses only built-in functions.

Texts are converted to templates in which those values are typed slots. Token windows (n-grams) of the document
templates are hash-joined to those of the benchmark. The matches for one item at one offset form an alignment, which
counts only if it fills the slots consistently: where the item repeats a value, the document must repeat its
replacement.

A slot-only (``bare``) window has almost no plain words, so its template would match any table. It matches on its
values, or on its template where a window with plain words has already aligned the item with the document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.relational import join_null_safe
from casemart.workspace import broadcast_if_small, lookup_table, materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"
# Units of length, mass, volume, time, speed and currency, and other symbols that follow a quantity.
_UNITS = """
    mm cm m km metre metres meter meters kilometre kilometres kilometer kilometers inch inches foot feet ft
    yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml litre litres liter liters gallon gallons cup cups second seconds minute minutes hour hours day days
    week weeks month months year years mph kph $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degrees
""".split()
# Numbers written as words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Words that are capitalised because they start a sentence. Any other capitalised word may be a name.
_SENTENCE_STARTERS = """
    after all an and as at before but by each every find for from he her his how if in is it of on she so that the
    their then there they this to we what when where which who why with you
""".split()

# Windows are prefiltered with a bitmap of benchmark hashes. It has at most 2**22 rows of 64 bits, so it is broadcast.
_BITMAP_ROW_BITS = 22
# A window shared by more than this many items is boilerplate. This affects the query plan, never the result.
_STOCK_ITEMS = 16
# A window that is mostly slots counts as slot-only if it has fewer plain words than this.
_MIN_PLAIN_WORDS = 2
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ITEM_KEY = ["item_hash", "item_tokens"]
_ITEM_COLUMNS = ["item_id", "n_items", *_ITEM_KEY]


def canonicalise(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tokenise ``text`` and return the ``keys``, its lower-cased ``words`` and their ``template`` with typed slots."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_number = ((word >= "0") & (word < ":")) | word.isin(_NUMBER_WORDS)
        is_name = (
            (token != word)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(_SENTENCE_STARTERS)
        )
        return (
            F.when(is_number, NUMBER)
            .when(word.isin(_UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    tokens = texts.select(
        *keys, F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0).alias("tokens")
    )
    # A sharp s upper-cases to SS, so both spellings must normalise to the same word.
    casefolded = F.transform(
        "tokens", lambda token: F.replace(F.lower(token), F.lit("ß"), F.lit("ss"))
    )
    words = tokens.withColumn("words", casefolded)
    return words.select(
        *keys,
        "words",
        F.zip_with("tokens", "words", to_template_token).alias("template"),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Return one row per document (``doc_id`` and ``text_hash``) and benchmark item leaked in it.

    Items are deduplicated by text, keeping the lowest ``item_id`` and their count as ``n_items``. An item is leaked
    if consistent alignments cover ``min_tokens`` of its tokens, or all tokens of a shorter item. Items under
    ``min_item_tokens`` are too short to indicate a leak and never match. An alignment's consistency is 1 minus the
    fraction of its slots that map a value to a second replacement, or two names to the same one.

    Each row reports ``matched_tokens``, ``coverage`` (the fraction of the item matched), ``first_token`` (the first
    matching position in the document) and ``reparameterised`` (whether any value differs). Case and punctuation are
    ignored.
    """
    id_aggs = F.min("item_id").alias("item_id"), F.count_distinct(
        F.struct("item_id")
    ).alias("n_items")
    distinct_items = benchmark.groupBy("text").agg(*id_aggs)
    items = distinct_items.select(
        "item_id",
        "n_items",
        F.xxhash64("text").alias("item_hash"),
        # Names cannot be detected in an all-lower-case or all-upper-case copy, so also index items in lower case.
        F.explode(F.array("text", F.lower("text"))).alias("text"),
    )
    index = materialize(_item_windows(items, window, min_item_tokens))
    sizes = sorted(row.size for row in index.select("size").distinct().collect()) or [
        window
    ]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    windows = _prefilter_windows(
        _document_windows(canonicalise(texts, _DOCUMENT_KEY), sizes), index
    )
    required_tokens = F.least(F.lit(min_tokens), "item_tokens")
    alignments = _alignments(_match_windows(windows, index, required_tokens))
    consistent_alignments = alignments.filter(
        F.col("conflicts") <= (1 - min_consistency) * F.col("slots")
    )
    candidate_leaks = consistent_alignments.groupBy(*_DOCUMENT_KEY, *_ITEM_COLUMNS).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias(
            "matched_tokens"
        ),
        F.min(F.col("offset") + F.array_min("covered")).alias("first_token"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    matched_tokens = F.col("matched_tokens")
    coverage = (matched_tokens / F.col("item_tokens")).alias("coverage")
    leaks = candidate_leaks.filter(matched_tokens >= required_tokens)
    return leaks.select(
        *_DOCUMENT_KEY,
        "item_id",
        "n_items",
        matched_tokens,
        coverage,
        "first_token",
        "reparameterised",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` leaked and longest leak from ``find_leaks``.

    Ties are broken by the lowest ``item_id``. Null and empty texts in either input never match, and long texts are
    not truncated. Rows with a null or duplicate id are each evaluated on their own text. Other columns are ignored.
    Empty ``docs`` gives an empty result, and an empty ``benchmark`` flags no rows.
    """
    details = F.struct(
        "item_id", "matched_tokens", "coverage", "first_token", "reparameterised"
    )
    longest_leak = F.min_by(details, F.struct(-F.col("matched_tokens"), details)).alias(
        "longest"
    )
    n_items = F.sum("n_items").alias("n_items")
    leaks = (
        find_leaks(docs, benchmark, **settings)
        .groupBy(*_DOCUMENT_KEY)
        .agg(n_items, longest_leak)
    )
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return join_null_safe(doc_keys, lookup_table(leaks), _DOCUMENT_KEY, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "longest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, returning the rest unchanged with all their columns."""
    leaks = lookup_table(
        find_leaks(docs, benchmark, **settings).select(*_DOCUMENT_KEY).distinct()
    )
    is_leak = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        F.xxhash64(docs["text"]) == leaks["text_hash"]
    )
    return docs.join(leaks, is_leak, "left_anti")


def _window(array_col: str, size: int) -> list[Column]:
    return [F.get(array_col, F.col("position") + step) for step in range(size)]


def _window_hashes(size: int) -> list[Column]:
    """Hash the template and the words of the window at ``position``. The word hash is null unless it is mostly slots."""
    template = _window("template", size)
    words = _window("words", size)
    slot_count = sum(token.startswith("<").cast("int") for token in template)
    return [
        F.xxhash64(F.lit(size), *template),
        F.when(2 * slot_count > size, F.xxhash64(F.lit(size), *words)),
    ]


def _window_positions(size: Column | int) -> Column:
    last_start = F.size("words") - size
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
        "position"
    )


def _item_windows(items: DataFrame, window: int, min_item_tokens: int) -> DataFrame:
    """Build the benchmark index, with one row per window hash. An item shorter than ``window`` is a single window.

    A template hash is flagged as either ``bare`` (slot-only) or ``worded``; a word hash has neither flag.
    """
    templates = canonicalise(items, ["item_id", "n_items", "item_hash"]).withColumn(
        "item_tokens", F.size("words")
    )
    eligible_items = templates.filter(F.col("item_tokens") >= min_item_tokens)
    windows = eligible_items.withColumn(
        "size", F.least("item_tokens", F.lit(window))
    ).select("*", _window_positions(F.col("size")))
    sizes = range(min(min_item_tokens, window), window + 1)
    hashes = F.coalesce(
        *[
            F.when(F.col("size") == size, F.array(*_window_hashes(size)))
            for size in sizes
        ]
    )
    hashed_windows = windows.select(
        "*", F.posexplode(hashes).alias("kind", "window_hash")
    ).dropna(subset="window_hash")
    template = F.slice("template", F.col("position") + 1, "size")
    plain_word_count = F.size(F.filter(template, lambda token: ~token.startswith("<")))
    is_template_hash = F.col("kind") == 0
    is_slot_only = (plain_word_count < _MIN_PLAIN_WORDS) & (
        2 * plain_word_count < F.col("size")
    )
    return hashed_windows.select(
        *_ITEM_COLUMNS,
        "size",
        "window_hash",
        (is_template_hash & is_slot_only).alias("bare"),
        (is_template_hash & ~is_slot_only).alias("worded"),
        F.col("position").alias("item_position"),
        F.slice("words", F.col("position") + 1, "size").alias("item_words"),
        template.alias("template"),
    ).distinct()


def _document_windows(templates: DataFrame, sizes: Sequence[int]) -> DataFrame:
    windows = templates.select("*", _window_positions(min(sizes)))
    hashes = F.array(
        *[window_hash for size in sizes for window_hash in _window_hashes(size)]
    )
    hashed_windows = windows.withColumn("window_hash", F.explode(hashes)).filter(
        F.col("window_hash").isNotNull()
    )
    words = F.slice("words", F.col("position") + 1, max(sizes))
    return hashed_windows.select(
        *_DOCUMENT_KEY, "position", "window_hash", words.alias("words")
    )


def _prefilter_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Apply a bitmap filter that keeps nearly all windows out of the shuffle if the index is too large to broadcast."""
    bitmap_row = F.shiftrightunsigned("window_hash", 64 - _BITMAP_ROW_BITS)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col("window_hash").bitwiseAND(63).cast("int"),
    )
    bitmap = F.broadcast(
        index.groupBy(bitmap_row.alias("row")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    return windows.join(
        bitmap,
        (bitmap_row == F.col("row")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _match_windows(
    windows: DataFrame, index: DataFrame, required_tokens: Column
) -> DataFrame:
    """Return the matching windows of every document-item pair that could share ``required_tokens`` tokens.

    Boilerplate, such as the opening of a multiple-choice question, would pair every document containing it with
    every item containing it, so it is joined only for pairs that also share another window.
    Slot-only templates are joined only at the offsets where a ``worded`` window matches.
    """
    boilerplate = materialize(_boilerplate_windows(index, required_tokens))
    slot_only_index = index.filter("bare")
    has_boilerplate = not boilerplate.isEmpty()
    has_slot_only = not slot_only_index.isEmpty()
    if not has_boilerplate and not has_slot_only:
        return windows.join(broadcast_if_small(index), "window_hash")
    selective_index = lookup_table(
        index.filter(~F.col("bare")).join(
            boilerplate, [*_ITEM_KEY, "window_hash"], "left_anti"
        )
    )
    materialized_windows = materialize(windows)
    matches = materialized_windows.join(selective_index, "window_hash")
    if has_boilerplate:
        candidates = (
            matches.select(*_DOCUMENT_KEY, *_ITEM_KEY)
            .distinct()
            .join(broadcast_if_small(boilerplate), _ITEM_KEY)
        )
        matches = matches.unionByName(
            join_null_safe(
                materialized_windows,
                lookup_table(candidates),
                [*_DOCUMENT_KEY, "window_hash"],
            )
        )
    return (
        matches.unionByName(
            _match_slot_only_windows(materialized_windows, slot_only_index, matches)
        )
        if has_slot_only
        else matches
    )


def _match_slot_only_windows(
    windows: DataFrame, slot_only_index: DataFrame, matches: DataFrame
) -> DataFrame:
    """Match an item's slot-only templates at the exact positions implied by its ``worded`` rows in ``matches``."""
    offset = (F.col("position") - F.col("item_position")).alias("offset")
    alignments = (
        matches.filter("worded").select(*_DOCUMENT_KEY, *_ITEM_KEY, offset).distinct()
    )
    candidates = alignments.join(lookup_table(slot_only_index), _ITEM_KEY)
    expected_windows = candidates.withColumn(
        "position", F.col("offset") + F.col("item_position")
    ).drop("offset")
    return join_null_safe(
        windows,
        lookup_table(expected_windows),
        [*_DOCUMENT_KEY, "position", "window_hash"],
    )


def _boilerplate_windows(index: DataFrame, required_tokens: Column) -> DataFrame:
    """Return the index rows of windows shared by many items.

    An item is included only if its shared and slot-only windows together cover fewer than ``required_tokens`` tokens.
    """
    slot_only_index = index.filter("bare")
    index = index.filter(~F.col("bare"))
    item_counts = index.groupBy("window_hash").agg(
        F.count_distinct("item_hash").alias("items")
    )
    shared_windows = index.join(
        item_counts.filter(F.col("items") > _STOCK_ITEMS), "window_hash", "left_semi"
    )
    start = F.col("item_position")
    token_position = F.explode(F.sequence(start, start + F.col("size") - 1)).alias(
        "place"
    )
    covered_positions = shared_windows.unionByName(slot_only_index).select(
        *_ITEM_KEY, token_position
    )
    item_coverage = covered_positions.groupBy(*_ITEM_KEY).agg(
        F.count_distinct("place").alias("covered")
    )
    return shared_windows.join(
        item_coverage.filter(F.col("covered") < required_tokens), _ITEM_KEY, "left_semi"
    )


def _alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matches by document, item and offset. The collected sets are bounded by the item's token count."""
    tokens = matches.select("*", F.posexplode("template").alias("step", "slot"))
    step, slot = F.col("step"), F.col("slot")
    token_position = F.col("item_position") + step
    original = F.get("item_words", step)
    replacement = F.get("words", step)
    is_slot = slot.startswith("<")
    is_name = slot == NAME
    substitution = F.array(original, replacement)

    def count_distinct_if(condition: Column, value: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, value)))

    one_to_many_conflicts = count_distinct_if(
        is_slot, substitution
    ) - count_distinct_if(is_slot, original)
    many_to_one_conflicts = count_distinct_if(
        is_name, substitution
    ) - count_distinct_if(is_name, replacement)
    return tokens.groupBy(
        *_DOCUMENT_KEY,
        *_ITEM_COLUMNS,
        (F.col("position") - F.col("item_position")).alias("offset"),
    ).agg(
        F.sort_array(F.collect_set(token_position)).alias("covered"),
        count_distinct_if(is_slot, token_position).alias("slots"),
        (one_to_many_conflicts + many_to_one_conflicts).alias("conflicts"),
        F.bool_or(original != replacement).alias("reparameterised"),
    )
