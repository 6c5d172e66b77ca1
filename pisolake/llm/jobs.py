"""Jobs that run each corpus operator over full lake tables with its default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    crc32,
    expr,
    format_string,
    get,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from pisolake.llm import (
    collocations,
    decontamination,
    html_extraction,
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    periodic_runs,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from pisolake.llm.collocations import CollocationConfig
from pisolake.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, text_or_empty
from pisolake.llm.jaccard_join import SimilarityConfig
from pisolake.llm.periodic_runs import PeriodicRunConfig
from pisolake.llm.tokens import TokenizerFile
from pisolake.sources.lake import Lake

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZERS = (TRAINING_TOKENIZER, "byte_bpe_50k.json")
SHARED_PASSAGE_WORDS = 51


def document_quality(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate each document's probability of being high quality from heuristic rule votes."""
    return quality.score_quality(Lake(spark, lake).read(DOCUMENTS))


def benchmark_leaks(spark: SparkSession, lake: str) -> DataFrame:
    """Flag documents with benchmark contamination and list the leaked items."""
    tables = Lake(spark, lake)
    docs = tables.read_spread(DOCUMENTS)
    benchmark = tables.read(BENCHMARK)
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "leaks")


def repeated_passages(spark: SparkSession, lake: str) -> DataFrame:
    """Report the bytes that substring deduplication removes per document, and hash the remainder.

    Passages of over fifty words shared with another document are also reported, since a passage of
    short words can fall below the byte threshold for removal.
    """
    docs = Lake(spark, lake).read_spread(DOCUMENTS)
    cleaned = substring_dedup.remove_repeated_substrings(
        docs, shared_words=SHARED_PASSAGE_WORDS
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    shared_lengths = transform("shared_spans", lambda span: span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (size(shared_lengths) > 0).alias("has_shared_passage"),
        zeroifnull(array_max(shared_lengths)).alias("longest_shared_words"),
    )


def toxicity_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Score each document's expected toxicity severity with a model fitted to the labelled data."""
    docs = Lake(spark, lake).read_spread(DOCUMENTS)
    return toxicity.score_toxicity(docs, train_severity_model(spark, lake)).select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "severity_grade"
    )


def document_licenses(spark: SparkSession, lake: str) -> DataFrame:
    """Return the licences detected in each document, with the matching sentence ids."""
    scanned = licenses.scan_licenses(Lake(spark, lake).read_spread(DOCUMENTS))
    return scanned.select("doc_id", "license", "licenses", "license_sentences")


def token_totals(
    spark: SparkSession,
    lake: str,
    *,
    batch_id: str = "documents",
    deleted: str | None = None,
    tokenizers: tuple[str, ...] = COUNTED_TOKENIZERS,
    output: str | None = None,
) -> DataFrame:
    """Apply the documents as one incremental batch to the token totals stored in `output`.

    `deleted` is the path to Parquet files listing the `doc_id` values to delete in this batch.
    """
    tables = Lake(spark, lake, output)
    tokenizer_files = [TokenizerFile(path) for path in tokenizers]
    deleted_ids = spark.read.parquet(deleted) if deleted else None
    return token_counts.apply_batch(
        tables, batch_id, tokenizer_files, tables.read_spread(DOCUMENTS), deleted_ids
    )


def repeated_lines(spark: SparkSession, lake: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report the removed ranges."""
    cleaned = line_dedup.remove_repeated_lines(Lake(spark, lake).read(DOCUMENTS))
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_runs"
    )


def packed_pieces(
    spark: SparkSession, lake: str, *, tokenizer: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    docs = Lake(spark, lake).read_spread(DOCUMENTS)
    return build_chunk_index(packing.pack_documents(docs, TokenizerFile(tokenizer)))


def page_texts(spark: SparkSession, lake: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = html_extraction.extract_main_text(Lake(spark, lake).read(PAGES))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, lake: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        Lake(spark, lake).read_spread(DOCUMENTS)
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def similar_documents(
    spark: SparkSession, lake: str, *, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's shingle count and the minimum id in its similarity component."""
    return jaccard_join.find_similarity_components(
        Lake(spark, lake).read(DOCUMENTS), rule
    )


def looping_texts(
    spark: SparkSession, lake: str, *, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Count each document's runs of consecutively repeated words and report the longest."""
    docs = Lake(spark, lake).read_spread(DOCUMENTS)
    return build_periodic_run_report(periodic_runs.collapse_periodic_runs(docs, rule))


def top_collocations(
    spark: SparkSession,
    lake: str,
    *,
    rule: CollocationConfig = CollocationConfig(),
    per_language: int = 2000,
) -> DataFrame:
    """Return the highest-scoring collocations for each language.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its weakest
    split, and `n` is the total word count.
    """
    phrases = collocations.mine_collocations(
        Lake(spark, lake).read_spread(DOCUMENTS), rule
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
    )
    top_phrases = collocations.get_top_phrases(phrases, per_language)
    return top_phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


JOBS = (
    document_quality,
    toxicity_scores,
    document_licenses,
    benchmark_leaks,
    repeated_passages,
    repeated_lines,
    near_duplicates,
    similar_documents,
    looping_texts,
    top_collocations,
    page_texts,
    token_totals,
    packed_pieces,
)


def train_severity_model(spark: SparkSession, lake: str) -> toxicity.SeverityModel:
    """Train the toxicity severity model on the lake's labelled documents."""
    tables = Lake(spark, lake)
    examples = toxicity.sample_labelled_examples(
        tables.read(DOCUMENTS), tables.read(LABELS)
    )
    return toxicity.fit_severity_model(toxicity.refine_grades(examples))


def build_periodic_run_report(collapsed: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and hashes of its runs and collapsed text.

    If several runs tie for longest, the first is reported.
    """
    lengths = col("runs.length")
    longest = get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int"))
    serialised_runs = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(serialised_runs, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def build_chunk_index(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed chunk's position and token id checksum, followed by `extra_columns`."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_columns = ("doc_tokens", "sequence_id", "offset", "source")
    return chunks.select(
        "doc_id", "start", "length", checksum, *placement_columns, *extra_columns
    )
