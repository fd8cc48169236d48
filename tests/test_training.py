from tessera.operators.metrics import per_class


def test_class_counts_keep_missing_labels_and_predictions_apart(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 0), (None, 1), (1, None), (None, None)]
    found = per_class(spark.createDataFrame(pairs, "label int, pred int")).select("c", "tp", "support", "predicted").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("0", 2, 3, 3), ("1", 1, 2, 3), ("2", 0, 1, 0), (None, 0, 2, 0), (None, 0, 0, 2)], key=str)
