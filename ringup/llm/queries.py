"""Queries that run the LLM data operators on a data folder with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from ringup.llm import chat, dedup, jaccard, licenses, mixing, packing, quality
from ringup.llm.common.tables import read
from ringup.llm.common.text import fold_case, in_fold
from ringup.llm.language_id import LanguageIdentifier
from ringup.llm.language_model import InterpolatedModel
from ringup.llm.neighbours import NeighbourIndex

# The mixture is 50% web text by domain and 50% English by language. Unlisted sources default to web text.
PRETRAINING_RECIPE = mixing.Recipe(
    domains={
        **dict.fromkeys(("src10", "src11", "src12", "src13", "src14", "src15"), "news"),
        **dict.fromkeys(("src16", "src17", "src18", "src19"), "books"),
    },
    domain_weights={"web": 0.5, "news": 0.25, "books": 0.25},
    language_weights={"en": 3, "de": 1, "es": 1, "fr": 1},
    corpus_share=1.0,
    max_epochs=2,
)


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return chat.render_perspectives(read(spark, sf_dir, "conversations"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.75, five-word shingles)."""
    return jaccard.jaccard_join(read(spark, sf_dir, "documents"))


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The document with the largest id in each group is canonical."""
    digest = {"text_sha256": lambda content: sha2(content, 256)}
    return dedup.find_exact_duplicates(
        read(spark, sf_dir, "documents"), fold_case, keep="largest", describe=digest
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is high quality."""
    return quality.score_quality(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is held out from training."""
    docs = read(spark, sf_dir, "documents")
    held_out = in_fold(col("doc_id"), 2, folds=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model. One of seven folds is held out from training."""
    model = InterpolatedModel(
        read(spark, sf_dir, "documents"), training=~in_fold(col("doc_id"), 2, folds=7)
    )
    return model.scores().select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.corpus.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return licenses.scan_licenses(read(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents, allowing repeats, into a pretraining mixture with a token budget equal to the corpus size."""
    return mixing.mix_sources(read(spark, sf_dir, "documents"), PRETRAINING_RECIPE)


def length_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each sequence of each document to a batch and a row within that batch."""
    return packing.plan_batches(read(spark, sf_dir, "documents"))
