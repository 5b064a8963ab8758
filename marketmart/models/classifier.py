"""The binary classifier shared by the predictive models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def fit_predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    estimator: LogisticRegression,
    output_col: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the probability of a true ``label`` to ``scoring_df``.

    Both inputs need a ``features`` vector column. The probability is stored in ``output_col`` and
    defaults to 0.5 if the training set is empty.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn(output_col, lit(0.5))
    examples_df = train_df.select("features", col("label").cast("double"))
    model = estimator.fit(examples_df, {estimator.family: "binomial"})
    return model.transform(scoring_df).withColumn(
        output_col, vector_to_array("probability")[1]
    )
