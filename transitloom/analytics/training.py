"""Shared model training utilities: a stable train/test split, deterministic partitioning and a balanced classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7
_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4


def assign_train_test_split(labelled_condition: str, id_col: str) -> Column:
    """Split rows matching the SQL condition into "train" (75%) and "test" by ID hash. Others are "unlabelled"."""
    return F.expr(f"""CASE WHEN ({labelled_condition}) IS NOT TRUE THEN 'unlabelled'
                 WHEN md5(concat(dataset_id, '|', {id_col})) < '4' THEN 'test'
                 ELSE 'train' END""")


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by key. MLlib samples per partition, so a seed alone does not ensure reproducibility."""
    n_partitions = max(_MIN_PARTITIONS, n_rows // _ROWS_PER_PARTITION)
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


def classify(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    n_trees: int = 20,
    max_depth: int = 6,
) -> DataFrame:
    """Fit a random forest on the `features` array of the "train" split and score all rows.

    Adds `predicted` (the label as a string) and `chances` (a map from label to probability). Both are null
    if there are no training rows. Classes are weighted by inverse frequency to correct for imbalance.
    """
    df = df.withColumns(
        {
            "vector": array_to_vector("features"),
            "label_text": F.expr(f"string({label_col})"),
        }
    )
    train_df = df.filter("split = 'train'")
    class_counts = dict(sorted(train_df.groupBy("label_text").count().collect()))
    if not class_counts:
        return df.selectExpr(
            "*",
            "string(NULL) AS predicted",
            "CAST(NULL AS map<string,double>) AS chances",
        )

    labels = F.lit(list(class_counts))
    label_index = F.array_position(labels, F.col("label_text")) - 1
    # Integer-valued weights sum exactly in any order, which keeps training reproducible.
    class_weights = F.lit(
        [
            float(10 * max(class_counts.values()) // count)
            for count in class_counts.values()
        ]
    )
    weighted_df = repartition_deterministically(
        train_df, key_cols, sum(class_counts.values())
    ).select(
        "vector", label_index.alias("label"), class_weights[label_index].alias("weight")
    )
    forest = RandomForestClassifier(
        featuresCol="vector",
        weightCol="weight",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        seed=SEED,
    )
    probabilities = F.slice(vector_to_array("probability"), 1, len(class_counts))
    return (
        forest.fit(weighted_df)
        .transform(df)
        .withColumns(
            {
                "predicted": labels[F.expr("int(prediction)")],
                "chances": F.map_from_arrays(labels, probabilities),
            }
        )
    )
