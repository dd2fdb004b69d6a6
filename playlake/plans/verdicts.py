"""Verdicts for reviews that carry none, predicted from the wording of those that do.

The model is a logistic regression over the words of a text. Only words whose use
depends on the verdict beyond chance enter it, so rare and neutral words add no noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.plans.trends import used_words

#: Words are told apart by a hash of this many values, which bounds the model's size.
WORD_SLOTS = 1 << 18
#: Squared standard errors between a word's recommendation rate and the overall rate that
#: let it into the model. Chance alone brings in one neutral word in about 25 million.
EVIDENCE = 30.0
#: Strengths of the pull towards the overall rate, in reviews; the held-back texts choose.
PULLS = (1.0, 100.0)
#: One of this many texts is held back from learning while models are compared.
HELD_BACK = 10


def _slots(text: Column) -> Column:
    return F.array_distinct(F.transform(used_words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_SLOTS)).cast("string")))


def _labelled(reviews: DataFrame) -> DataFrame:
    return reviews.select("review", _slots(F.col("review")).alias("words"), F.col("recommended").cast("double").alias("label"))


def _telling_words(labelled: DataFrame, rate: float, reviews: int) -> list[str]:
    """Hashed words whose rate differs from the overall one beyond chance: at most ``WORD_SLOTS``."""
    words = labelled.select(F.explode("words").alias("word"), "label").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive"))
    spread = F.col("n") * rate * (1 - rate) * (1 - F.col("n") / reviews)
    evidence = F.try_divide(F.pow(F.col("positive") - F.col("n") * rate, 2), spread)
    return sorted(r.word for r in words.where(evidence > EVIDENCE).select("word").collect())


def _log_loss(probability: Column) -> Column:
    sure = F.greatest(F.least(probability, F.lit(1 - 1e-12)), F.lit(1e-12))
    return F.avg(-F.when(F.col("label") == 1, F.log(sure)).otherwise(F.log1p(-sure)))


def fit_verdicts(labelled: DataFrame, pull: float) -> PipelineModel:
    """Learn from ``words`` and ``label`` of all rows given; there must be at least one."""
    reviews, rate = labelled.agg(F.count(F.lit(1)), F.avg("label")).first()
    # The empty word occurs in no text and keeps the vocabulary from being empty.
    vocabulary = ["", *_telling_words(labelled, rate, reviews)]
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features").setBinary(True)
    ready = vectors.transform(labelled)
    return PipelineModel([vectors, LogisticRegression(regParam=pull / reviews, standardization=False, maxIter=50).fit(ready)])


def predict_verdicts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """``texts`` (with ``review``) and the ``recommend_probability`` of each."""
    scored = model.transform(texts.withColumn("words", _slots(F.col("review"))))
    return scored.select(*texts.columns, vector_to_array("probability")[1].alias("recommend_probability"))


def held_back_losses(reviews: DataFrame, pulls: Sequence[float] = PULLS) -> dict[float | None, float]:
    """Mean log loss on held-back texts per pull; ``None`` stands for always predicting the overall rate.

    All copies of a text are held back together. Empty if there is nothing to compare.
    """
    back = F.pmod(F.xxhash64("review"), F.lit(HELD_BACK)) == 0
    labelled = _labelled(reviews)
    learnt, held = labelled.where(~back), labelled.where(back)
    rate = learnt.agg(F.avg("label")).first()[0]
    plain = held.agg(_log_loss(F.lit(rate))).first()[0] if rate is not None else None
    if plain is None:
        return {}
    losses: dict[float | None, float] = {None: plain}
    for pull in pulls:
        scored = predict_verdicts(fit_verdicts(learnt, pull), held.select("review", "label"))
        losses[pull] = scored.agg(_log_loss(F.col("recommend_probability"))).first()[0]
    return losses


def short_review_verdicts(reviews_l: DataFrame, reviews_s: DataFrame) -> DataFrame:
    """Per short review the likelihood that its text recommends the game.

    ``reviews_s`` has ``reviewid``, ``gameid`` and ``review``; rows of one ``reviewid`` are
    copies. The pull that did best on held-back texts is used to learn from all reviews.
    With no review to learn from, every likelihood is one half.
    """
    kept = reviews_s.groupBy("reviewid").agg(F.min(F.struct("gameid", "review")).alias("kept")).select("reviewid", "kept.*")
    labelled = _labelled(reviews_l)
    if labelled.isEmpty():
        return kept.select("reviewid", "gameid", F.lit(0.5).alias("recommend_probability"))
    losses = held_back_losses(reviews_l)
    pull = min(PULLS, key=lambda p: losses.get(p, 0.0))
    return predict_verdicts(fit_verdicts(labelled, pull), kept).select("reviewid", "gameid", "recommend_probability")
