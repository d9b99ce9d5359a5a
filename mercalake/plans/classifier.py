"""A sentiment classifier trained on hand-labelled posts (Spark ML, distributed training).

Features are the post's words (NFC, lower case, runs of letters and digits) and word
pairs, hashed into a fixed-width vector, plus the language; a multinomial logistic
regression learns the four labels. Word pairs let the model see negations such as
"não gostei". Training and scoring run on the executors; only model weights reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.functions import tokens
from mercalake.plans.inputs import input_table
from mercalake.plans.posts import latest_copies, silver_posts_from_hits
from mercalake.session import fresh_workspace

LABELS = ["positive", "negative", "neutral", "mixed"]
HOLD_OUT_MODULUS = 5


def resolved_labels(labels: DataFrame) -> DataFrame:
    """One label per id: the most frequent, ties to the smallest by code point."""
    counts = labels.groupBy("id", "label").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("id").agg(F.max("n").alias("n"))
    return counts.join(most, ["id", "n"]).groupBy("id").agg(F.min("label").alias("label"))


def with_features(df: DataFrame, text_col: str, lang_col) -> DataFrame:
    lang = F.lit(lang_col) if isinstance(lang_col, str) else lang_col
    words = tokens(F.col(text_col))
    return df.withColumn("words", F.concat(F.coalesce(words, F.array().cast("array<string>")),
                                           F.array(F.concat(F.lit("lang:"), F.coalesce(lang, F.lit("none"))))))


def sentiment_pipeline(num_features: int = 1 << 15) -> Pipeline:
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    unigram_tf = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    pair_tf = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features)
    assembled = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    model = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                               maxIter=25, regParam=0.02, elasticNetParam=0.0, tol=1e-4)
    return Pipeline(stages=[pairs, unigram_tf, pair_tf, assembled, idf, model])


def label_index(label) -> F.Column:
    """Position of a label in LABELS, as the classifier's numeric target."""
    return (F.array_position(F.array(*[F.lit(x) for x in LABELS]), label) - 1).cast("double")


def labelled_examples(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """Labelled ids with non-null text: (id, text, lang, label)."""
    latest = latest_copies(posts).where(F.col("text").isNotNull()).select("id", "text", "lang")
    return latest.join(resolved_labels(labels), "id")


def predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `predicted`, one of the trained labels."""
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=LABELS)
    return to_label.transform(model.transform(df)).drop(
        "words", "pairs", "tf_words", "tf_pairs", "tf", "features", "rawPrediction", "probability",
        "prediction")


def train_and_hold_out(labels: DataFrame, posts: DataFrame, model_path: str) -> DataFrame:
    """Train on ids with id mod 5 != 0, save the model to a new `model_path`, and predict
    the held-out ids."""
    examples = with_features(labelled_examples(labels, posts), "text", F.col("lang"))
    examples = examples.where(F.col("label").isin(LABELS)).withColumn("label_index", label_index(F.col("label")))
    held_out = F.pmod(F.col("id"), F.lit(HOLD_OUT_MODULUS)) == 0
    training = examples.where(~held_out).checkpoint()
    model = sentiment_pipeline().fit(training)
    model.write().save(model_path)
    scored = predictions(PipelineModel.load(model_path), examples.where(held_out))
    return scored.select("id", "label", "predicted")


def train_sentiment_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the classifier on hand labels and report its predictions on held-out posts."""
    model_path = model_path or f"{fresh_workspace(spark, 'sentiment-model')}/model"
    return train_and_hold_out(input_table(spark, tables_dir, "sentiment_labels"),
                              input_table(spark, tables_dir, "posts"), model_path)


def predict_silver_posts(model: PipelineModel, silver: DataFrame, lang: str = "pt") -> DataFrame:
    """One prediction per distinct silver id with text (its smallest message)."""
    per_id = (silver.where(F.col("msg").isNotNull()).groupBy("id").agg(F.min("msg").alias("msg")))
    return predictions(model, with_features(per_id, "msg", lang)).select("id", "predicted")


def predict_post_sentiment(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every silver post with the trained classifier (trained first when no model is given)."""
    if model_path is None:
        model_path = f"{fresh_workspace(spark, 'sentiment-model')}/model"
        train_sentiment_classifier(spark, tables_dir, model_path).count()
    model = PipelineModel.load(model_path)
    silver = silver_posts_from_hits(input_table(spark, tables_dir, "search_hits"))
    return predict_silver_posts(model, silver)
