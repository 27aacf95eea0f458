"""An exact edit-distance join that avoids all-pairs comparison, even within large blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import with_group_aggregates
from starloom.operators.ranking import top_k
from starloom.sources.scratch import materialize, materialize_with_metrics

# Up to this block size, pairwise comparison is cheaper than generating signatures.
LARGE_BLOCK_THRESHOLD = 8192
# N-gram sizes used to build a text's fingerprint.
FINGERPRINT_NGRAM_SIZES = (1, 2)
NGRAM_SIZE = 4
# An n-gram is common if it occurs in more than this many texts on each side of a block.
COMMON_GRAM = 16


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the ``left_id``/``right_id`` pairs in each block with texts within ``max_edits``.

    Both inputs need ``id``, ``block`` and ``text`` columns; rows with a null block or text never
    match. The result includes the Levenshtein ``distance``, measured in code points.

    Blocks with at most ``block_threshold`` rows on one side are compared pairwise, using a cheap
    fingerprint filter that prunes nearly all pairs. In larger blocks, only texts that share a
    signature are compared, which introduces no false negatives.
    """
    left, right = (df.dropna(subset=["block", "text"]) for df in (left, right))
    tagged = left.selectExpr("block", "true AS is_left").union(
        right.selectExpr("block", "false")
    )
    min_side_count = F.expr("least(count_if(is_left), count_if(NOT is_left)) AS size")
    large_blocks, metrics = materialize_with_metrics(
        tagged.groupBy("block")
        .agg(min_side_count)
        .filter(F.col("size") > block_threshold),
        count=F.count("*"),
    )
    left = left.selectExpr("id AS left_id", "block", "text AS left_text")
    right = right.selectExpr("id AS right_id", "block", "text AS right_text")
    columns = ["left_id", "right_id", "distance"]
    if not metrics["count"]:
        return _verified(
            find_candidate_pairs(left, right, max_edits), max_edits
        ).select(columns)

    candidates = find_candidate_pairs(
        left.join(large_blocks, "block", "left_anti"), right, max_edits
    )
    left, right = (
        materialize(df.join(large_blocks, "block", "left_semi")) for df in (left, right)
    )
    signature_matches = (
        materialize(_match_distinct_texts(left, right, max_edits))
        .join(left, ["block", "left_text"])
        .join(right, ["block", "right_text"])
    )
    return (
        _verified(candidates, max_edits)
        .select(columns)
        .union(signature_matches.select(columns))
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Join on ``block`` and prune ``left_text``/``right_text`` pairs by fingerprint.

    A fingerprint consists of the text length and one 64-bit mask per n-gram size, in which each
    n-gram sets one bit. An edit changes at most n n-grams, so it clears at most n of those bits.
    """

    def with_fingerprint(df: DataFrame, side: str) -> DataFrame:
        starts = f"sequence(1, greatest(length({side}_text), 1))"
        masks = (
            f"aggregate({starts}, 0L, (bits, start) -> bits | "
            f"shiftleft(1L, hash(substring({side}_text, start, {n})) & 63)) AS {side}_{n}"
            for n in FINGERPRINT_NGRAM_SIZES
        )
        return df.selectExpr("*", f"length({side}_text) AS {side}_length", *masks)

    predicates = [
        f"bit_count({side}_{n} & ~{other_side}_{n}) <= {n * max_edits}"
        for n in FINGERPRINT_NGRAM_SIZES
        for side, other_side in (("left", "right"), ("right", "left"))
    ]
    pairs = with_fingerprint(left, "left").join(
        with_fingerprint(right, "right"), "block"
    )
    return pairs.filter(
        " AND ".join([*predicates, f"abs(left_length - right_length) <= {max_edits}"])
    )


def _verified(candidates: DataFrame, max_edits: int) -> DataFrame:
    distance = F.levenshtein("left_text", "right_text", max_edits)
    return candidates.withColumn("distance", distance).filter("distance >= 0")


def _match_distinct_texts(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Deduplicate texts before matching so that duplicates add no extra comparisons."""

    def hash_distinct_texts(df: DataFrame, side: str) -> DataFrame:
        texts = df.select("block", f"{side}_text").distinct()
        return materialize(texts.withColumn(f"{side}_hash", F.xxhash64(*texts.columns)))

    left = hash_distinct_texts(left, "left")
    right = hash_distinct_texts(right, "right")
    tagged = left.selectExpr("*", "true").union(right.selectExpr("*", "false"))
    hash_pairs = candidate_pairs(
        tagged.toDF("block", "text", "hash", "is_left"), max_edits
    )
    candidates = hash_pairs.join(left, "left_hash").join(right, ["right_hash", "block"])
    return _verified(candidates, max_edits).drop("left_hash", "right_hash")


def candidate_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``left_hash`` and ``right_hash`` of texts that share a signature.

    Uses prefix filtering: an edit changes at most `NGRAM_SIZE` n-grams, so similar texts share one
    of their rarest n-grams. This is ineffective for short texts and for texts whose prefix includes
    common n-grams. Those use deletion signatures, which are more numerous but rarely match by chance.
    """
    starts = f"sequence(1, length(text) - {NGRAM_SIZE - 1})"
    ngram = f"xxhash64(block, substring(text, start, {NGRAM_SIZE}))"
    ngrams = texts.filter(F.length("text") >= NGRAM_SIZE).selectExpr(
        "hash",
        "is_left",
        f"explode(array_distinct(transform({starts}, start -> {ngram}))) AS sign",
    )
    frequency = F.expr("least(count_if(is_left), count_if(NOT is_left))")
    ngram_counts = with_group_aggregates(ngrams, ["sign"], holders=frequency)
    prefix_size = NGRAM_SIZE * max_edits + 1
    prefixes = materialize(
        top_k(ngram_counts, ["hash", "is_left"], ["holders", "sign"], prefix_size)
    )

    is_common = F.col("holders") > COMMON_GRAM
    is_short = F.length("text") < NGRAM_SIZE * (max_edits + 1)
    unselective = texts.filter(~is_short).join(
        prefixes.filter(is_common), ["hash", "is_left"], "left_semi"
    )
    deletions = _deletion_signatures(
        texts.filter(is_short).unionByName(unselective), max_edits
    )
    signatures = deletions.union(prefixes.filter(~is_common).select(deletions.columns))

    left = signatures.filter("is_left").selectExpr("sign", "hash AS left_hash")
    right = signatures.filter("NOT is_left").selectExpr("sign", "hash AS right_hash")
    return left.join(right, "sign").drop("sign").distinct()


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash all variants with up to ``max_edits`` deletions; matching texts share at least one."""
    variants = "transform(sequence(1, length(text) + 1), i -> overlay(text, '', i, 1))"
    for _ in range(max_edits):
        texts = texts.withColumn("text", F.expr(f"explode(array_distinct({variants}))"))
    return texts.select(
        "hash", "is_left", F.xxhash64("block", "text").alias("sign")
    ).distinct()
