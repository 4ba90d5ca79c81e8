"""Predefined corpus jobs that run on a data directory. Each takes ``(spark, data_dir)``.

Each job applies one operator to the full ``documents`` table and reports on every document, with
hashes in place of long texts and token ID lists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formleaf.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    language_id,
    lm_scoring,
    packing,
    periodic_runs,
    sharding,
    simhash,
    token_counts,
)
from formleaf.llm.batches import read_documents
from formleaf.llm.chunks import resolve_tokenizer_path
from formleaf.llm.edit_embedding import cluster_near_duplicates
from formleaf.llm.revisits import resolve_revisits
from formleaf.llm.substrings import annotate_repeated_substrings
from formleaf.llm.warc import read_archives
from formleaf.sources.dataset import Dataset
from formleaf.workspace import create_scratch_folder

FOLDS = 5
SHARDS = 8
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
AUDITED_FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}

REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeated)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EQUAL_TEXTS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY content)
"""

FILTER_ORDERS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(content, '[A-Z]')) > 5 * length(content), 'C', ''),
               if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
               if(min(doc_id) OVER (PARTITION BY content) < doc_id, 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split
), traced AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM traced
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    annotated_df = annotate_repeated_substrings(
        read_documents(spark, data_dir, "doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return annotated_df.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 80% of the documents and predict the language of all of them."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    model = language_id.train(docs.where(~is_held_out))
    return language_id.identify_languages(docs.drop("lang"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token IDs."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT)
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return build_packing_report(
        read_documents(spark, data_dir, "doc_id", "text"), tokenizer_dir
    )


def near_copies_by_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that are transitively linked by small edit distances."""
    return cluster_near_duplicates(read_documents(spark, data_dir, "doc_id", "text"))


def document_shards(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign documents to eight shards balanced by bytes; ``slot`` is the position within a shard.

    The slot map is stored in ``slot_map_dir``. If one already exists there, it is updated.
    """
    docs = Dataset(spark, data_dir).table("documents").select("doc_id", "text")
    slot_map = sharding.rebalance(
        docs, slot_map_dir or create_scratch_folder(spark, "slot-map"), SHARDS
    )
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    sharded_df = (
        sharding.assign_shards(docs, slot_map)
        .withColumn("text_crc32", checksum)
        .drop("text")
    )
    return sharding.add_shard_positions(sharded_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "split_group",
        F.lit(slot_map.version).alias("map_version"),
    )


def build_revisit_report(records: DataFrame) -> DataFrame:
    """Resolve not-modified revisits in WARC records, returning headers and payload as strings."""
    header_lines = F.transform(
        "headers", lambda header: F.concat_ws(": ", header["name"], header["value"])
    )
    return resolve_revisits(records).withColumns(
        {
            "headers": F.array_join(header_lines, "\n"),
            "payload": F.col("payload").cast("string"),
        }
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the revisits in all WARC files in ``data_dir`` and its subdirectories."""
    return build_revisit_report(read_archives(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and hash the token IDs and the decoded text."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return bpe.round_trip(
        read_documents(spark, data_dir, "doc_id", "text"), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to those marked as high quality in ``labels``."""
    high_quality_labels = Dataset(spark, data_dir).table("labels").where("quality = 1")
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return lm_scoring.cross_entropy_difference(docs, high_quality_labels)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest ID in each group as kept."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    marked_df = exact_dedup.mark_duplicates(docs, keep="largest", fold_case=True)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a SimHash Hamming distance of at most 4."""
    components_df = simhash.find_near_duplicates(
        read_documents(spark, data_dir, "doc_id", "text")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return components_df.select("doc_id", fingerprint_hex, "component_id")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count each text's tokens and report how many characters and tokens fit within ``limit``."""
    vocabulary = token_counts.read_vocabulary(
        resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    )
    byte_length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_documents(spark, data_dir, "doc_id", "text").withColumn(
        "n_bytes", byte_length
    )
    counts_df = token_counts.count_prefix_tokens(docs, vocabulary, keep_text=False)
    return counts_df.withColumn(
        "fitting_chars", token_counts.longest_prefix_length(limit)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "fitting_chars",
        token_counts.tokens_in_prefix(F.col("fitting_chars")).alias("fitting_tokens"),
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's most repeated run, with hashes of its runs and collapsed text."""
    runs_df = periodic_runs.find_runs(docs.select("doc_id", "text"), keep_text=False)
    run_lines = F.expr(
        r"transform(runs, it -> concat(it.start, ',', it.length, ',', it.period, '\n'))"
    )
    return runs_df.withColumn(
        "strongest", periodic_runs.get_most_repeated_run(F.col("runs"))
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ordering of five quality filters, per source and against ``labels``."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "source")
    filter_results = filter_audit.evaluate_quality_filters(
        docs, Dataset(spark, data_dir).table("labels")
    )
    return filter_audit.audit_filter_orders(
        filter_results, AUDITED_FILTERS, watched=["good", "toxic"]
    )
