from foldwise.plans import biopsies


def run(df):
    df.write.format("noop").mode("overwrite").save()


def test_models_resource_use(spark, sf001):
    got = {r.model: r for r in biopsies.models_resource_use(spark, sf001).collect()}
    assert set(got) == {"naive_bayes", "random_forest_classifier", "mlp"}
    assert got["random_forest_classifier"].accuracy >= 0.9 and got["mlp"].accuracy >= 0.85
    at_once = spark.sparkContext.defaultParallelism
    for r in got.values():
        assert r.n_tasks > 0 and r.shuffle_bytes >= 0 and 0 < r.cpu_seconds <= 1.05 * r.task_seconds + 0.001 * r.n_tasks
        assert r.task_seconds <= 1.05 * r.seconds * at_once + 0.001 * r.n_tasks
    exact = {r.model: r.value for r in biopsies.compare_models(spark, sf001).where("metric = 'accuracy'").collect()}
    assert got["naive_bayes"].accuracy == exact["naive_bayes"]
