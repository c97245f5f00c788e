"""Recurring themes of short texts, discovered without labels.

Distinct wordings are counted once each, however often they were sent. Their
words, without function words and those that a caller ignores, feed a latent
Dirichlet allocation (Blei et al. 2003; online fitting after Hoffman et al. 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft.functions import text

#: Theme of texts without any recurring term.
NO_THEME = -1


@dataclass(frozen=True)
class ThemeModel:
    pipeline: PipelineModel

    def labels(self, words: int = 3) -> dict[int, str]:
        """The heaviest terms of every theme, as its name."""
        vocabulary, themes = self.pipeline.stages[1].vocabulary, self.pipeline.stages[-1]
        return {row["topic"]: ", ".join(vocabulary[i] for i in row["termIndices"]) for row in themes.describeTopics(words).collect()}


def wording(texts: Column) -> Column:
    """The words of a text in lower case, the form in which texts are compared; NULL without any."""
    joined = F.array_join(text.tokens(texts), " ")
    return F.when(joined != "", joined)


def _words(wordings: DataFrame) -> DataFrame:
    return wordings.select("wording", F.split("wording", " ").alias("words"))


def fit_themes(wordings: DataFrame, themes: int = 12, seed: int = 42, ignored: list[str] | None = None, max_terms: int = 5000) -> ThemeModel:
    """Discover ``themes`` themes among distinct ``wording`` values.

    A term must occur in at least two wordings. The same wordings, seed and number of
    shuffle partitions give the same themes, whatever the order of the rows.
    """
    stop = [*StopWordsRemover.loadDefaultStopWords("english"), *(ignored or [])]
    remover = StopWordsRemover(inputCol="words", outputCol="terms", stopWords=stop)
    placed = _words(wordings).repartition("wording").sortWithinPartitions("wording").cache()
    try:
        terms = remover.transform(placed).select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
        vocabulary = [r["term"] for r in terms.where("n > 1").orderBy(F.desc("n"), "term").limit(max_terms).collect()]
        counts = CountVectorizerModel.from_vocabulary(vocabulary or ["?"], inputCol="terms", outputCol="counts")
        lda = LDA(featuresCol="counts", k=themes, seed=seed, maxIter=60, subsamplingRate=0.2, docConcentration=[0.05], topicConcentration=0.01)
        return ThemeModel(Pipeline(stages=[remover, counts, lda]).fit(placed))
    finally:
        placed.unpersist()


def assign_themes(model: ThemeModel, wordings: DataFrame) -> DataFrame:
    """Each ``wording`` with its likeliest ``theme``, ties to the smaller number, and the theme's name."""
    found = model.pipeline.transform(_words(wordings))
    shares = vector_to_array("topicDistribution")
    theme = F.when(F.array_max(shares) > 0, F.array_position(shares, F.array_max(shares)).cast("int") - 1).otherwise(NO_THEME)
    names = model.labels()
    name = F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), F.col("theme"))
    return found.select("wording", theme.alias("theme")).withColumn("theme_terms", name)
