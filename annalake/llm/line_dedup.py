"""Remove near-duplicates of earlier lines in the corpus, using an exact set-similarity join.

When words are sorted globally by ascending frequency, two similar lines must share a word in their prefixes.
Candidate pairs are pruned with a length filter, a positional filter (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008) and a bitmap filter (Sandes, Teodoro and Melo,
"Bitmap filter", 2020). The filters have no false negatives, and the remaining pairs are verified on the full sets.

This module uses only DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalake.llm.corpus import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    run_with_cleanup,
    select_keyed_texts,
    replace_document_text,
    setting,
    join_document_results,
)
from annalake.session import materialize

# Number of hashed counters for word frequencies, which bounds the data copied to every task. Collisions
# overestimate frequencies. That can add candidates, but never changes the result.
NUM_COUNTERS = 2**20

# A word that occurs in more lines than this may indicate a large cluster of similar lines.
HOT_WORD_THRESHOLD = 200

# Lines in such a cluster have the word at nearly the same prefix position. This is the minimum number of lines
# at one position for the group to get a leader.
_FOLLOWERS = 16

# Each task shuffles every counter it touches, and most partitions touch the same ones. Coalesce this many per task.
_PARTITIONS_PER_COUNT = 4

# Number of 64-bit slots in the bitmap that prefilters the few lines and documents a step looks up: 1 MB for any corpus.
_BITMAP_FILTER_SLOTS = 2**17

_LENGTH_BUCKET_EXPR = "int(log2({}))"

# The bitmap filter is weak for long lines, so extend their prefix by one word and require two matches.
_PREFIX_MATCHES_EXPR = "if({} > 64, 2, 1)"

# SQL escape sequences for ASCII whitespace other than space and line feed.
_WHITESPACE_ESCAPES = (r"\t", r"\u000B", r"\u000C", r"\r")


def line_dedup_report(
    documents: DataFrame, threshold: float = 0.8, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` and ``text`` for each row of ``documents``.

    Lines are split on line feeds and numbered from 0. Each line is represented by the set of 64-bit hashes of its
    lowercased words, split on ASCII whitespace. A line is removed if it has a Jaccard similarity of at least
    ``threshold`` with any earlier input line, either in a document with a smaller id or earlier in the same
    document. Blank lines are always kept. ``text`` is the deduplicated text.

    A null text has no lines and stays null. Null ids sort last, and different texts with the same id are ordered
    by text hash. Duplicate rows are treated as one document and get the same result. Other columns are ignored,
    and empty input produces an empty result.
    """
    return _deduplicate_lines(
        documents.select("doc_id", "text"), threshold, counters
    ).selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "rest AS text",
    )


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Deduplicate lines as in ``line_dedup_report``, dropping documents that lose all their words as a result."""
    cleaned = _deduplicate_lines(documents, threshold, counters)
    was_blank = _is_blank(r"replace(coalesce(document.text, ''), '\n')")
    return replace_document_text(
        cleaned.filter(f"first_lines IS NOT NULL OR {was_blank}"), "rest"
    )


def _deduplicate_lines(
    documents: DataFrame, threshold: float, counters: int
) -> DataFrame:
    if (
        not 0 < threshold <= 1
        or counters.bit_count() != 1
        or not 2 <= counters <= 2**26
    ):
        raise ValueError(
            "threshold must be above 0 and at most 1, and counters a power of two from 2 to 2**26"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    first_lines = run_with_cleanup(
        documents.sparkSession,
        lambda: _find_first_occurrences(documents, min_similarity, counters),
    )
    line_numbers = "transform(lines, (line, number) -> number)"
    duplicate_or_blank = f"array_except({line_numbers}, coalesce(first_lines, array()))"
    remaining_text = f"array_join(transform(array_except({line_numbers}, removed_lines), number -> lines[number]), '\\n')"
    return (
        join_document_results(documents, first_lines)
        .withColumn("lines", F.expr(r"coalesce(split(document.text, '\n'), array())"))
        .withColumn(
            "removed_lines",
            F.expr(
                f"filter({duplicate_or_blank}, number -> NOT {_is_blank('lines[number]')})"
            ),
        )
        .withColumn(
            "rest",
            F.expr(f"if(size(removed_lines) = 0, document.text, {remaining_text})"),
        )
    )


def _find_first_occurrences(
    documents: DataFrame, min_similarity: Fraction, counters: int
) -> DataFrame:
    """Return each document's ``first_lines``: the numbers of its non-blank lines that match no earlier line."""
    # Persist because both counting and sorting read the hashed words. Lost blocks are recomputed from the texts.
    lines = _hash_lines(documents).persist(StorageLevel.DISK_ONLY)
    try:
        word_counts = _estimate_word_counts(lines, counters)
        distinct_lines = materialize(
            _rank_distinct_lines(
                _with_prefixes(
                    _sort_words_by_frequency(lines, word_counts, counters),
                    min_similarity,
                )
            )
        )
    finally:
        lines.unpersist(blocking=True)
    is_hot_word = f"word >= {(word_counts.filter(f'count <= {HOT_WORD_THRESHOLD}').count() << _hash_suffix_bits(counters)) - 2**31}"
    known_duplicates = _verify_pairs(
        _leader_pairs(distinct_lines, min_similarity, is_hot_word),
        distinct_lines,
        documents,
        min_similarity,
    )
    flagged_lines = distinct_lines.join(
        known_duplicates.withColumn("settled", F.lit(True)), "rank", "left"
    )
    pairs = _candidate_pairs(flagged_lines, min_similarity, is_hot_word).join(
        known_duplicates.toDF("later"), "later", "left_anti"
    )
    duplicates = _lookup_line_positions(
        distinct_lines,
        known_duplicates.union(
            _verify_pairs(pairs, distinct_lines, documents, min_similarity)
        ),
    )
    duplicates = duplicates.selectExpr(*DOCUMENT_KEY, "line_no AS repeated")
    line_numbers = distinct_lines.select(*DOCUMENT_KEY, "line_no").unionByName(
        duplicates, allowMissingColumns=True
    )
    first_lines_expr = (
        "array_except(collect_list(line_no), collect_list(repeated)) AS first_lines"
    )
    return (
        line_numbers.groupBy(*DOCUMENT_KEY)
        .agg(F.expr(first_lines_expr))
        .filter("size(first_lines) > 0")
    )


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each line's position, two hashes of the raw line, and 32-bit ``hashes`` of its distinct words."""
    lines = select_keyed_texts(documents).selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    # A cast declared with ANSI mode off truncates each hash to its low 32 bits, which avoids a lambda.
    with setting(documents.sparkSession, "spark.sql.ansi.enabled", "false"):
        return lines.selectExpr(
            *DOCUMENT_KEY,
            "line_no",
            "xxhash64(line) AS line_hash",
            "xxhash64(1, line) AS line_check",
            f"CAST(array_remove(array_distinct({_word_hashes_expr('line')}), xxhash64('')) AS array<int>) AS hashes",
        )


def _estimate_word_counts(lines: DataFrame, counters: int) -> DataFrame:
    """Return every counter ``id`` with the ``count`` of word hashes whose high bits equal that id."""
    coalesced = lines.coalesce(
        max(1, lines.rdd.getNumPartitions() // _PARTITIONS_PER_COUNT)
    )
    counter_ids = coalesced.selectExpr("explode(hashes) AS hash").selectExpr(
        f"hash >>> {_hash_suffix_bits(counters)} AS id"
    )
    all_counters = lines.sparkSession.range(counters).selectExpr("int(id) AS id")
    with setting(
        lines.sparkSession, "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20"
    ):
        return materialize(
            all_counters.join(
                counter_ids.groupBy("id").count().hint("shuffle_hash"), "id", "left"
            ).fillna(0)
        )


def _sort_words_by_frequency(
    lines: DataFrame, word_counts: DataFrame, counters: int
) -> DataFrame:
    """Convert each line's ``hashes`` to ``words``, integer ids sorted by ascending frequency.

    A per-counter XOR mask replaces the high bits of a hash with that counter's frequency rank. The masks are a
    scalar subquery, so the lookup needs no shuffle. The lambda is kept short because Spark interprets lambdas.
    """
    ranked = word_counts.withColumn(
        "place", F.row_number().over(Window.orderBy("count", "id")) - 1 - counters // 2
    )
    packed = ranked.selectExpr(
        f"shiftleft(bigint(id), 32) + ((id ^ place) & {counters - 1}) AS counter"
    )
    mask_expr = (
        f"shiftleft(int(counter & {counters - 1}), {_hash_suffix_bits(counters)})"
    )
    masks = packed.selectExpr(
        f"transform(sort_array(collect_list(counter)), counter -> {mask_expr})"
    ).scalar()
    word_id = f"coalesce(hash ^ masks[hash >>> {_hash_suffix_bits(counters)}], 0)"
    sorted_words = f"sort_array(transform(hashes, hash -> {word_id})) AS words"
    return lines.withColumn("masks", masks).selectExpr(
        "* EXCEPT (hashes, masks)", sorted_words
    )


def _with_prefixes(lines: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Replace each line's ``words`` with their ``size``, ``bitmap`` and ``prefix``. Shift amounts wrap modulo 64."""
    return lines.selectExpr(
        "* EXCEPT (words)",
        "size(words) AS size",
        "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, word)) AS bitmap",
        f"slice(words, 1, {_max_unshared_words('size(words)', min_similarity)} + {_PREFIX_MATCHES_EXPR.format('size(words)')}) AS prefix",
    )


def _rank_distinct_lines(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct non-blank line, with a ``rank`` that increases in corpus order."""
    sort_key = f"coalesce(doc_id, {MAX_DOC_ID}) AS doc_order, text_hash, line_no"
    first_occurrence = F.expr(
        f"min(struct({sort_key}, doc_id, size, bitmap, prefix)) AS first"
    )
    ordered = (
        lines.groupBy("line_hash", "line_check")
        .agg(first_occurrence)
        .select("first.*")
        .filter("size > 0")
    )
    ordered = ordered.orderBy("doc_order", "text_hash", "line_no").drop("doc_order")
    return ordered.withColumn("rank", F.monotonically_increasing_id())


def _leader_pairs(
    distinct_lines: DataFrame, min_similarity: Fraction, is_hot_word: str
) -> DataFrame:
    """Pair likely members of large clusters with leaders, the earliest lines with the same hot prefix words.

    One earlier match is enough to mark a line as a duplicate. Nearly all cluster members find one here, which
    avoids comparing them with each other.
    """
    index_prefix = f"slice(prefix, 1, {_max_unshared_words('size', 2 * min_similarity / (1 + min_similarity))} + 1)"
    hot_entries = distinct_lines.selectExpr(
        "*", f"posexplode({index_prefix}) AS (position, word)"
    ).filter(is_hot_word)
    leader_aggs = (
        F.min_by(name, "rank").alias(name) for name in ("rank", "size", "bitmap")
    )
    groups = hot_entries.groupBy("word", "position").agg(
        F.expr("count(*) AS members"), *leader_aggs
    )
    leaders = materialize(groups.filter(f"members >= {_FOLLOWERS}").drop("members"))
    pairs = _filtered_join(
        _apply_bitmap_filter(hot_entries, leaders, "word"),
        leaders,
        min_similarity,
        "1",
        "a.rank > b.rank",
    )
    return pairs.selectExpr(
        "a.rank AS later", "b.rank AS earlier", "a.size + b.size AS sizes"
    ).distinct()


def _candidate_pairs(
    lines: DataFrame, min_similarity: Fraction, is_hot_word: str
) -> DataFrame:
    """Return the pairs that pass all filters, including every match where at least one line is not ``settled``.

    The longer line of a pair probes with its full prefix. The overlap must cover a larger fraction of the shorter
    line, so fewer of its words are indexed. A hot word has one index key per length bucket. Settled lines (known
    duplicates) probe the odd key after it, which holds a second entry for unsettled lines only.
    """
    entry_cols = ("rank", "size", "bitmap", "position")
    probes = lines.selectExpr("*", "posexplode(prefix) AS (position, word)")
    length_buckets = f"sequence({_LENGTH_BUCKET_EXPR.format('size - ' + _max_unshared_words('size', min_similarity))}, {_LENGTH_BUCKET_EXPR.format('size')})"
    probes = probes.selectExpr(
        "*", f"explode(if({is_hot_word}, {length_buckets}, array(0))) AS class"
    )
    probes = probes.selectExpr(
        *entry_cols,
        f"{_index_key('class')} + if({is_hot_word} AND settled, 1, 0) AS word",
    )
    index_prefix = f"slice(prefix, 1, {_max_unshared_words('size', 2 * min_similarity / (1 + min_similarity))} + {_PREFIX_MATCHES_EXPR.format('size')})"
    index = lines.selectExpr("*", f"posexplode({index_prefix}) AS (position, word)")
    bucket_key = _index_key(_LENGTH_BUCKET_EXPR.format("size"))
    index_keys = f"if({is_hot_word}, if(settled, array({bucket_key}), array({bucket_key}, {bucket_key} + 1)), array({_index_key('0')}))"
    index = index.selectExpr(*entry_cols, f"explode({index_keys}) AS word")
    required_matches = f"least({_PREFIX_MATCHES_EXPR.format('b.size')}, b.size - {_max_unshared_words('b.size', min_similarity)})"
    joined = _filtered_join(
        probes,
        index,
        min_similarity,
        required_matches,
        "(a.size > b.size OR (a.size = b.size AND a.rank > b.rank))",
    )
    rank_exprs = (
        "greatest(a.rank, b.rank) AS later",
        "least(a.rank, b.rank) AS earlier",
    )
    pairs = joined.selectExpr(
        *rank_exprs, "a.size + b.size AS sizes", f"{required_matches} AS matches"
    )
    return (
        pairs.groupBy(*pairs.columns)
        .count()
        .filter("count >= matches")
        .drop("count", "matches")
    )


def _filtered_join(
    probes: DataFrame,
    index: DataFrame,
    min_similarity: Fraction,
    required_matches: str,
    order: str,
) -> DataFrame:
    """Join ``probes`` (as ``a``) to ``index`` (as ``b``) on word, applying the bitmap, length and positional filters.

    A row passes only if its word could be among the first ``required_matches`` shared words of two similar lines.
    """
    total_size = "double(a.size) + b.size"
    conditions = (
        "a.word = b.word",
        _meets_jaccard_threshold(
            f"({total_size} - bit_count(a.bitmap ^ b.bitmap)) * 0.5D",
            total_size,
            min_similarity,
        ),
        _meets_jaccard_threshold("least(a.size, b.size)", total_size, min_similarity),
        _meets_jaccard_threshold(
            f"least(a.size - a.position, b.size - b.position) + {required_matches} - 1",
            total_size,
            min_similarity,
        ),
        order,
    )
    return probes.alias("a").join(index.alias("b"), F.expr(" AND ".join(conditions)))


def _verify_pairs(
    pairs: DataFrame,
    distinct_lines: DataFrame,
    documents: DataFrame,
    min_similarity: Fraction,
) -> DataFrame:
    """Return the ``rank`` of each ``later`` line whose exact similarity to a paired ``earlier`` line meets the threshold."""
    pairs = materialize(pairs)
    positions = materialize(
        _lookup_line_positions(
            distinct_lines, pairs.selectExpr("explode(array(later, earlier)) AS rank")
        )
    )
    positions_by_doc = positions.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_list(struct(rank, line_no)) AS wanted")
    )
    candidate_docs = join_document_results(
        _apply_bitmap_filter(documents.select("doc_id", "text"), positions, "doc_id"),
        positions_by_doc,
        "inner",
    )
    # The outer array ensures that each text is split only once, however many of its lines are extracted.
    extract_lines_expr = "lines -> transform(wanted, one -> (one.rank AS rank, lines[one.line_no] AS line))"
    candidate_lines = candidate_docs.selectExpr(
        rf"inline(transform(array(split(document.text, '\n')), {extract_lines_expr})[0])"
    )
    candidate_lines = materialize(
        candidate_lines.dropDuplicates(["rank"]).selectExpr(
            "rank", f"{_word_hashes_expr('line')} AS words"
        )
    )
    joined = pairs.join(candidate_lines.toDF("later", "a"), "later").join(
        candidate_lines.toDF("earlier", "b"), "earlier"
    )
    overlap = "size(array_remove(array_intersect(a, b), xxhash64('')))"
    return materialize(
        joined.filter(_meets_jaccard_threshold(overlap, "sizes", min_similarity))
        .selectExpr("later AS rank")
        .distinct()
    )


def _lookup_line_positions(distinct_lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the ``rank``, document key and ``line_no`` of each line whose rank is in ``ranks``."""
    lines = _apply_bitmap_filter(
        distinct_lines.select("rank", *DOCUMENT_KEY, "line_no"), ranks, "rank"
    )
    return lines.join(ranks.distinct(), "rank")


def _apply_bitmap_filter(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose integer ``key`` hashes to the same bit as a key in ``lookup_keys``.

    Matching keys always pass, including nulls, but false positives are possible. The bitmap is a scalar subquery,
    so the other rows are dropped at the scan and never shuffled.
    """
    slot = f"(hash(bigint({key})) >>> 6) % {_BITMAP_FILTER_SLOTS}"
    bit = f"shiftleft(1L, hash(bigint({key})))"
    empty_slots = df.sparkSession.range(
        _BITMAP_FILTER_SLOTS, numPartitions=1
    ).selectExpr("int(id) AS slot", "0L AS bits")
    slots = (
        empty_slots.union(lookup_keys.selectExpr(slot, bit))
        .groupBy("slot")
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    bitmap = slots.selectExpr(
        "sort_array(collect_list(struct(slot, bits))).bits"
    ).scalar()
    return df.filter(F.get(bitmap, F.expr(slot)).bitwiseAND(F.expr(bit)) != 0)


def _hash_suffix_bits(counters: int) -> int:
    """Return the number of low bits left in a 32-bit hash after the counter id."""
    return 33 - counters.bit_length()


def _index_key(length_bucket: str) -> str:
    """Build a SQL expression that packs ``word`` and a length bucket into an even join key."""
    return f"(shiftleft(word & {2**32 - 1}, 6) + 2 * {length_bucket})"


def _is_blank(line: str) -> str:
    return f"trim(LEADING ' {''.join(_WHITESPACE_ESCAPES)}' FROM {line}) = ''"


def _word_hashes_expr(line: str) -> str:
    """Build a SQL expression that hashes a line's words, including any empty strings from the split.

    Splitting on a literal space is much cheaper, so it is used when the line has no other whitespace.
    """
    has_other_whitespace = " OR ".join(
        f"contains({line}, '{escape}')" for escape in _WHITESPACE_ESCAPES
    )
    words = rf"if({has_other_whitespace}, split(lower({line}), '\\s'), split(lower({line}), ' '))"
    return f"transform({words}, word -> xxhash64(word))"


def _max_unshared_words(size: str, min_shared_ratio: Fraction) -> str:
    """Build a SQL expression for the maximum number of unshared words in a line, given ``min_shared_ratio``."""
    return f"int(bigint({size}) * {min_shared_ratio.denominator - min_shared_ratio.numerator} div {min_shared_ratio.denominator})"


def _meets_jaccard_threshold(
    overlap: str, total_size: str, min_similarity: Fraction
) -> str:
    """Build a SQL predicate for whether two lines with this ``overlap`` and ``total_size`` reach ``min_similarity``.

    Doubles represent these integers exactly and avoid an overflow check on every operation in the join.
    """
    return f"double({overlap}) * {min_similarity.numerator + min_similarity.denominator} >= double({total_size}) * {min_similarity.numerator}"
