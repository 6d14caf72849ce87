"""Topic similarity search that avoids an all-pairs comparison of books.

Each text is a sparse vector over the words it shares with at least one other text, and texts are compared
by cosine similarity. For each word in a book, the books within one grade level that weight that word
highest become candidates. The top-scoring candidates are then reranked using their full vectors.
Exact search also compares every other book that an upper bound on the cosine cannot prune.

Books of similar grade level are grouped into blocks, so each posting and candidate vector is shuffled once
per block. That is still many times the size of the vectors, so blocks are processed in batches, and each
batch releases its shuffle files.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfgrade.functions import nominations
from shelfgrade.functions.arrays import evaluate_once, array_sum
from shelfgrade.functions.encoding import text_digest
from shelfgrade.functions.layout import split_at_markers
from shelfgrade.functions.tallies import tally_words
from shelfgrade.operators.scoring import score_texts
from shelfgrade.operators.syllables import SyllableCounter
from shelfgrade.scaling.joins import broadcast_if_small, lookup_join, salted_join
from shelfgrade.scaling.picking import top_per_key
from shelfgrade.scaling.windows import count_preceding, sliced_window
from shelfgrade.sources.storage import scratch_table, union_all
from shelfgrade.workspace import freeing_shuffles, materialize

DEFAULT_NUM_CANDIDATES = 30
# Books are binned by quarter grade. Only the outermost bins in range can hold books more than a grade away.
_BINS_PER_GRADE = 4
# A word with this document frequency gets half its weight, since books may share a rare word by chance.
_HALF_WEIGHT_BOOKS = 5
_MIN_LIFT = 1.01
# Rounding masks differences in floating-point summation order, keeping rankings deterministic.
_DECIMALS = 9
# Exceeds the rounding error of a sum, so a bound never prunes a tie.
_TOLERANCE = 1e-5
# Fraction of the threshold allotted to low-weight words. Raising it joins fewer words but compares more pairs.
_LOW_WEIGHT_FRACTION = 0.5
# Target number of batches. Fewer are used if a batch would have too few (book, word) entries.
_NUM_BATCHES = 16
_SMALLEST_TURN = 300_000
# Block size is the total words in a block's candidates, assuming they are distinct and of average length.
_LARGEST_BLOCK = 6_000_000
_MIN_BLOCK_SIZE = 3_000_000
# Target number of (book, word) entries per vocabulary bucket.
_WORDS_PER_BUCKET = 4_000_000
_VECTOR_COLUMNS = ["book_id", "grade_level", "words", "weights"]
_PAIR_KEYS = ["book_id", "similar_book_id"]
_CANDIDATE_RENAMES = {
    "book_id": "similar_book_id",
    "grade_level": "similar_grade_level",
    "weight": "offered",
}


def describe_texts(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Replace ``text`` with its ``digest``, its scores and the word counts of its body (``words``)."""
    with_body = texts.withColumn(
        "body", evaluate_once(split_at_markers("text")["body"])
    )
    features = with_body.withColumns(
        {"digest": text_digest("text"), "words": tally_words("body")}
    ).drop("body")
    return score_texts(features, syllables)


def find_similar_books(
    books: DataFrame,
    places: int = 5,
    breadth: int = DEFAULT_NUM_CANDIDATES,
    exact: bool = False,
) -> DataFrame:
    """Rank the most similar other texts within one grade level of each book from `describe_texts`.

    Books are deduplicated by text digest: duplicates get the same recommendations, and only the one
    with the smallest id is recommended for other books.
    """
    features = books.select("book_id", "digest", "grade_level", "words")
    with (
        freeing_shuffles(books.sparkSession),
        scratch_table(features, "profiles") as profiles,
    ):
        canonical = materialize(
            profiles.groupBy("digest").agg(F.min("book_id").alias("original_id"))
        )
        id_mapping = lookup_join(
            profiles.select("book_id", "digest"),
            canonical,
            ["digest"],
            salt_by="book_id",
        )
        id_mapping = materialize(id_mapping.select("book_id", "original_id"))
        canonical_ids = broadcast_if_small(
            canonical.select(col("original_id").alias("book_id"))
        )
        keywords = extract_book_keywords(
            profiles.join(canonical_ids, "book_id", "left_semi")
        )
        neighbours = find_nearest_neighbours(
            keywords, places, breadth, exact
        ).withColumnRenamed("book_id", "original_id")
    return salted_join(id_mapping, neighbours, ["original_id"], salt_by="book_id").drop(
        "original_id"
    )


def extract_book_keywords(books: DataFrame) -> DataFrame:
    """Return ``(book_id, grade_level, keyword, weight)`` for every word that a book shares with another.

    Topical words are bursty: a book that uses one tends to repeat it (Church and Gale, 1995).
    A word's lift is its repeat rate divided by its rate in an average book. Each book's weights
    are L2-normalized.
    """
    book_words = (
        books.withColumn("length", evaluate_once(array_sum("words.occurrences")))
        .select("book_id", "grade_level", "length", inline("words"))
        .withColumnRenamed("word", "keyword")
    )
    occurrences = col("occurrences")
    length = col("length")
    doc_freq = count("*")
    lift = avg((occurrences - 1) / length) / (
        F.sum(occurrences / length) / books.count()
    )
    salience = (
        log(greatest(lift, lit(_MIN_LIFT))) * doc_freq / (doc_freq + _HALF_WEIGHT_BOOKS)
    )
    shared_words = book_words.groupBy("keyword").agg(
        when(doc_freq > 1, F.round(salience, 6)).alias("salience")
    )
    weighted = lookup_join(
        book_words, materialize(shared_words.dropna()), ["keyword"], salt_by="book_id"
    ).select(
        "book_id",
        "grade_level",
        "keyword",
        ((1 + log(occurrences)) * col("salience")).alias("weight"),
    )
    norms = materialize(
        weighted.groupBy("book_id").agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))
    )
    with_norms = weighted.join(broadcast_if_small(norms), "book_id")
    return with_norms.withColumn(
        "weight", F.round(col("weight") / col("norm"), _DECIMALS)
    ).drop("norm")


def find_nearest_neighbours(
    keywords: DataFrame,
    places: int,
    breadth: int = DEFAULT_NUM_CANDIDATES,
    exact: bool = False,
) -> DataFrame:
    """Return each book's ``places`` nearest neighbours within one grade, with the top contributing keyword.

    ``breadth`` candidates per book are compared in full. Each word contributes a third as many from the
    low end, the middle and the high end of the eligible grade range. Cost is linear in the number of books.
    The search can miss a neighbour that ranks highly for no single word; raising ``breadth`` improves recall.

    With ``exact``, no neighbour is missed at any ``breadth``. This requires the unit vectors from
    `extract_book_keywords`, and cost is quadratic in the books that share a high-weight word and a grade.

    ``keywords`` is evaluated several times, so materialize it first if it is expensive to compute.
    """
    spark = keywords.sparkSession
    breadth = max(breadth, places)
    # Keep one extra, since a book may itself be among the top postings for a word.
    postings_per_word = -(-breadth // 3) + 1
    binned = keywords.dropna(subset=["book_id", "grade_level", "keyword"]).withColumn(
        "step", floor(col("grade_level") * _BINS_PER_GRADE)
    )
    with freeing_shuffles(spark):
        vocabulary = materialize(_index_keywords(binned))
        book_sizes = binned.groupBy("step", "book_id").count()
        bin_stats = materialize(
            book_sizes.groupBy("step").agg(
                count("*").alias("books"), F.sum("count").alias("uses")
            )
        )
        num_books, num_entries = (
            total or 1 for total in bin_stats.agg(F.sum("books"), F.sum("uses")).first()
        )
        buckets = max(
            spark.sparkContext.defaultParallelism, num_entries // _WORDS_PER_BUCKET
        )
        blocked_vectors = _assign_blocks(
            _build_sparse_vectors(binned, vocabulary),
            bin_stats,
            num_books,
            num_entries,
            breadth,
        )
        with (
            scratch_table(
                blocked_vectors.sortWithinPartitions("block"), "vectors"
            ) as vectors,
            scratch_table(
                _get_top_books_per_word(vectors, buckets, postings_per_word), "leaders"
            ) as top_postings,
        ):
            batches = vectors.groupBy("turn").agg(
                F.min("step"), F.max("step")
            ).collect() or [(0, 0, 0)]
            batch_results = []
            for batch_id, min_bin, max_bin in batches:
                in_grade_range = col("step").between(
                    min_bin - _BINS_PER_GRADE, max_bin + _BINS_PER_GRADE
                )
                query_vectors, eligible_vectors = vectors.filter(
                    col("turn") == batch_id
                ), vectors.filter(in_grade_range)
                candidates = materialize(
                    _generate_candidates(
                        query_vectors,
                        top_postings.filter(in_grade_range),
                        buckets,
                        postings_per_word,
                        breadth,
                    )
                )
                batch_results.append(
                    materialize(
                        _rank_candidates(
                            candidates.withColumn("part", lit(0)),
                            query_vectors,
                            eligible_vectors,
                            places,
                        )
                    )
                )
            neighbours = union_all(batch_results)
            if exact:
                exact_candidates = _partition_candidate_pairs(
                    _find_pairs_by_prefix_filter(
                        materialize(keywords), neighbours, places
                    ),
                    vectors,
                    breadth,
                )
                neighbours = materialize(
                    _rank_candidates(
                        materialize(exact_candidates), vectors, vectors, places
                    )
                )
    return lookup_join(neighbours, vocabulary, ["word"], salt_by="book_id").select(
        "book_id",
        "place",
        "similar_book_id",
        "keyword",
        "similarity",
        "grade_level",
        "similar_grade_level",
    )


def _index_keywords(keywords: DataFrame) -> DataFrame:
    """Assign each distinct ``keyword`` its index in sort order, as ``word``."""
    indexed = sliced_window(
        keywords.select("keyword").distinct(), [], ["keyword"], word=count_preceding()
    )
    return indexed.withColumn("word", col("word").cast("int"))


def _build_sparse_vectors(keywords: DataFrame, vocabulary: DataFrame) -> DataFrame:
    entries = sort_array(collect_list(struct("word", "weight"))).alias("entries")
    indexed = lookup_join(keywords, vocabulary, ["keyword"], salt_by="book_id")
    books = indexed.groupBy("book_id", "grade_level", "step").agg(entries)
    return books.withColumns(
        {"words": col("entries.word"), "weights": col("entries.weight")}
    ).drop("entries")


def _assign_blocks(
    vectors: DataFrame, bin_stats: DataFrame, books: int, num_entries: int, breadth: int
) -> DataFrame:
    """Hash-partition each grade bin into blocks sized by load, and assign each ``block`` a batch (``turn``)."""
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    batch_size = max(num_entries / _NUM_BATCHES, _SMALLEST_TURN)
    block_size = min(
        max(breadth * batch_size / parallelism, _MIN_BLOCK_SIZE), _LARGEST_BLOCK
    )
    load, num_blocks = col("load"), col("blocks")
    # An unpartitioned window is safe here: there is one row per quarter grade, regardless of corpus size.
    cumulative_window = Window.orderBy("step")
    bin_layout = (
        bin_stats.select(
            "step", greatest("uses", col("books") * (num_entries / books)).alias("load")
        )
        .withColumn("blocks", floor(load * breadth / block_size) + 1)
        .withColumns(
            {
                "first": F.sum(num_blocks).over(cumulative_window) - num_blocks,
                "before": F.sum(load).over(cumulative_window) - load,
            }
        )
    )
    block_offset = pmod(xxhash64("book_id"), num_blocks)
    batch_id = floor((col("before") + block_offset * load / num_blocks) / batch_size)
    return vectors.join(broadcast(bin_layout), "step").select(
        batch_id.alias("turn"),
        (col("first") + block_offset).alias("block"),
        "step",
        *_VECTOR_COLUMNS,
    )


def _get_top_books_per_word(
    vectors: DataFrame, buckets: int, postings_per_word: int
) -> DataFrame:
    """Return the top books by weight per word and grade bin. Each task takes a local top-k before the shuffle."""
    local_top_k = partial(
        nominations.local_leaders, buckets=buckets, count=postings_per_word
    )
    partial_postings = vectors.mapInArrow(
        local_top_k, nominations.TOP_POSTINGS_SCHEMA
    ).groupBy("step", "bucket")
    return partial_postings.applyInArrow(
        lambda postings: nominations.merge_top_postings(postings, postings_per_word),
        nominations.TOP_POSTINGS_SCHEMA,
    )


def _generate_candidates(
    books: DataFrame,
    top_postings: DataFrame,
    buckets: int,
    postings_per_word: int,
    candidates_per_book: int,
) -> DataFrame:
    query_words = (
        books.select("block", "step", explode("words").alias("word"))
        .groupBy("block", "step", (col("word") % buckets).cast("long").alias("bucket"))
        .agg(collect_set("word").alias("words"))
    )
    block_postings = _cogroup(query_words, top_postings, "bucket").applyInArrow(
        lambda queries, postings: nominations.build_block_postings(
            queries, postings, _BINS_PER_GRADE, postings_per_word
        ),
        nominations.BLOCK_POSTINGS_SCHEMA,
    )
    candidates = _cogroup(books, block_postings, "block").applyInArrow(
        lambda query_vectors, postings: nominations.select_candidates(
            query_vectors, postings, candidates_per_book, _DECIMALS
        ),
        nominations.CANDIDATES_SCHEMA,
    )
    return candidates.filter(size("nominees") > 0)


def _rank_candidates(
    candidates: DataFrame, books: DataFrame, eligible_vectors: DataFrame, places: int
) -> DataFrame:
    """Rank each book's candidates by cosine similarity. Candidate vectors are sent once per block and ``part``."""
    candidate_ids = candidates.select(
        "block", "part", explode("nominees").alias("book_id")
    ).distinct()
    query_vectors = books.select(*_VECTOR_COLUMNS).join(
        candidates.hint("shuffle_hash"), "book_id"
    )
    candidate_vectors = eligible_vectors.select(*_VECTOR_COLUMNS).join(
        candidate_ids.hint("shuffle_hash"), "book_id"
    )
    cosines = _cogroup(query_vectors, candidate_vectors, "block", "part").applyInArrow(
        nominations.compare, nominations.SIMILARITY_SCHEMA
    )
    scored_pairs = cosines.withColumn("similarity", F.round("cosine", _DECIMALS)).drop(
        "cosine"
    )
    return top_per_key(
        scored_pairs, ["book_id"], [desc("similarity"), "similar_book_id"], places
    )


def _cogroup(left: DataFrame, right: DataFrame, *keys: str):
    """Cogroup two DataFrames by ``keys``. Columns are re-aliased to avoid ambiguity when both share lineage."""
    left, right = (
        df.select(
            *(col(name).alias(name) for name in dict.fromkeys([*keys, *df.columns]))
        ).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right)


def _partition_candidate_pairs(
    pairs: DataFrame, vectors: DataFrame, breadth: int
) -> DataFrame:
    """Group pairs into candidate lists with at most ``breadth`` entries per book and ``part``."""
    row_number = F.row_number().over(
        Window.partitionBy("book_id").orderBy("similar_book_id")
    )
    parts = pairs.withColumn("part", floor((row_number - 1) / breadth)).groupBy(
        "book_id", "part"
    )
    candidate_lists = parts.agg(collect_list("similar_book_id").alias("nominees"))
    return candidate_lists.join(vectors.select("book_id", "block"), "book_id")


def _find_pairs_by_prefix_filter(
    keywords: DataFrame, neighbours: DataFrame, places: int
) -> DataFrame:
    """Return the pairs whose cosine may reach the threshold (``bar``) set by a book's current k-th neighbour.

    A book's lowest-weight words contribute at most their norm to any cosine (Bayardo, Ma and Srikant, 2007).
    A candidate must therefore share one of its other words, and score within that norm of the threshold on them.
    """
    weight, candidate_weight, threshold, norm = map(
        col, ("weight", "offered", "bar", "norm")
    )
    thresholds = neighbours.filter(col("place") == places).select(
        "book_id", (col("similarity") - _TOLERANCE).alias("bar")
    )
    book_window = Window.partitionBy("book_id")
    is_low_weight = norm < _LOW_WEIGHT_FRACTION * threshold
    prefix_words = materialize(
        keywords.join(thresholds, "book_id", "left")
        .fillna(0, ["bar"])
        .withColumn(
            "norm",
            sqrt(F.sum(weight**2).over(book_window.orderBy("weight", "keyword"))),
        )
        .withColumn(
            "light_norm", zeroifnull(F.max(when(is_low_weight, norm)).over(book_window))
        )
        .filter(~is_low_weight)
    )
    grade = floor("grade_level")
    probes = prefix_words.withColumn("grade", explode(sequence(grade - 1, grade + 1)))
    postings = keywords.withColumn("grade", grade).withColumnsRenamed(
        _CANDIDATE_RENAMES
    )
    unmatched_norm = sqrt(1 + _TOLERANCE - F.sum(candidate_weight**2))
    return (
        salted_join(probes, postings, ["keyword", "grade"], salt_by="book_id")
        .filter(_is_eligible_pair())
        .groupBy(*_PAIR_KEYS, "bar", "light_norm")
        .agg(
            (
                F.sum(weight * candidate_weight) + col("light_norm") * unmatched_norm
            ).alias("bound")
        )
        .filter(col("bound") >= threshold)
        .select(*_PAIR_KEYS)
    )


def _is_eligible_pair() -> Column:
    is_different_book = col("book_id") != col("similar_book_id")
    return is_different_book & (
        F.abs(col("grade_level") - col("similar_grade_level")) <= 1
    )
