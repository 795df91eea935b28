"""Jobs that run the corpus operators on full tables in a data directory and return compact reports.

Texts and token ids are reported as digests, so that reports can be stored and compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import bpe
from postlake.llm.decontamination import find_contamination
from postlake.llm.exact_dedup import mark_exact_copies
from postlake.llm.frames import read_corpus
from postlake.llm.html_text import extract_main_text
from postlake.llm.jaccard_join import find_jaccard_components
from postlake.llm.line_dedup import drop_repeated_lines
from postlake.llm.packing import pack_sequences, explode_sequence_pieces
from postlake.llm.quality import score_quality
from postlake.llm.secret_scan import PATTERN_KINDS, find_secrets
from postlake.llm.token_shards import TokenShards
from postlake.llm.tokenizing import TOKEN_DTYPE
from postlake.llm.url_filter import judge_urls, url_path
from postlake.llm.whitening import Whitening
from postlake.operators.joins import skew_join
from postlake.storage import folders
from postlake.storage.workspace import resolve_output_folder
from postlake.tables import empty_table

PACKING_END_ID = 1
SHARD_END_ID = 0
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

_TOKEN_COUNT_SQL = f"length(token_ids) div {TOKEN_DTYPE.itemsize} AS n_tokens"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained id and the size of each document's exact-duplicate group."""
    marked = mark_exact_copies(read_corpus(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and report the position of each piece."""
    pieces = explode_sequence_pieces(
        pack_sequences(read_corpus(spark, data_dir), PACKING_END_ID)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fixed-pattern match counts, a digest of those spans, and the full list of secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(read_corpus(spark, data_dir)).select("doc_id", "token_ids")
    return bpe.decode(encoded).selectExpr(
        "doc_id",
        _TOKEN_COUNT_SQL,
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each document appear in an earlier document, and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return find_jaccard_components(read_corpus(spark, data_dir), width=3, threshold=0.9)


def token_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as searchable token shards, then read them back and summarize each document."""
    shards = TokenShards(spark, resolve_output_folder(spark, output))
    shards.write(read_corpus(spark, data_dir), SHARD_END_ID)
    return shards.documents().selectExpr(
        "doc_id", "start", _TOKEN_COUNT_SQL, "crc32(token_ids) AS ids_crc32"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked by a URL rule, falling back to host reputation.

    A page is labelled if its path ends in the numeric id of a labelled document, and is bad if that document
    is toxic or low quality. Without a ``labels`` table, only the rules can block a page.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    url_doc_id = F.regexp_extract(
        url_path("url"), r"/([0-9]+)(/|\.html)?\z", 1
    ).try_cast("bigint")
    labels = empty_table(spark, {"doc_id": "bigint", "quality": "int", "toxic": "int"})
    if folders.exists(spark, f"{data_dir}/labels.parquet"):
        labels = read_corpus(spark, data_dir, "labels")
    doc_labels = labels.selectExpr("bigint(doc_id)", "quality = 0 OR toxic = 1 AS bad")
    labelled_urls = skew_join(
        pages.select("url", url_doc_id.alias("doc_id")).dropna(), doc_labels, ["doc_id"]
    )
    return judge_urls(pages, labelled_urls, URL_RULES).drop("url")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base signals, whether it is kept, and its probability of being good."""
    scored = score_quality(read_corpus(spark, data_dir), carry=["doc_id"])
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *signals, "base_failed", "kept", "quality")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's projection onto the top four whitened components, with fit statistics."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = Whitening.fit(vectors)
    projections = model.transform(vectors).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return projections.select(
        "vec_id",
        F.expr("pos + 1 AS component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.expr("try_cast(deviation AS bigint) AS deviation"),
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        F.lit(model.identity_error()).alias("identity_error"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    digest_sql = "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256"
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        digest_sql,
        "contaminated",
    )
