"""Tests for fitted models and the ``pyspark.ml`` estimators."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import col, lit, pmod, udf, when

from shardfit import (
    L1,
    L2,
    LOGISTIC,
    FeatureSpace,
    LinearModel,
    Settings,
    UnsolvedError,
    solve,
    train,
    train_resumably,
)
from shardfit.ml import (
    GradientDescent,
    Lasso,
    LinearRegression,
    LinearSVM,
    LogisticRegression,
    Ridge,
)
from shardfit.model import TrainingSummary
from shardfit.operators.lookups import small_table
from shardfit.plans.regression import ELASTIC_NET, HUBER
from shardfit.training.weights import ArrayWeights, TableWeights
from tests.support.brute_force import (
    ReferenceDataset,
    solve_logistic_regression,
    svm_lower_bound,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import (
    NO_BROADCAST,
    assert_matches_reference_fit,
    get_physical_plan,
    generate_random_data,
    to_examples,
)
from tests.support.stored import add_intercept

DATA = generate_random_data(sparse=False, shard_sizes={0: 50, 1: 30})
DENSE_VECTORS = [[1.0, 2.0], [0.0, 0.0], [1.0], [None, 1.0], None]
SPARSE_VECTORS = [
    ([0, 1], [1.0, 2.0]),
    ([], []),
    ([2**31 - 1], [1.0]),
    ([1, 0], [1.0, 1.0]),
    None,
]


@pytest.fixture
def table(spark):
    return to_examples(spark, DATA, sparse=False).usable()


@pytest.mark.parametrize("sparse", [False, True], ids=["dense", "sparse"])
@pytest.mark.parametrize("limits", [{}, NO_BROADCAST], ids=["array", "table"])
def test_loaded_model_scores_valid_vectors_and_returns_null_for_invalid(
    spark, configure, tmp_path, sparse, limits
):
    weights = ArrayWeights(np.arange(3, dtype=np.int32), np.array([-0.5, 1.0, 2.0]))
    space = FeatureSpace(2, sparse, intercept=True)
    LinearModel(spark, "svm", space, weights, {}, TrainingSummary(1, 0, 1)).save(
        str(tmp_path)
    )
    configure(limits)
    model = LinearModel.load(spark, str(tmp_path))
    assert isinstance(model.weights, TableWeights if limits else ArrayWeights)

    vector_type = (
        "struct<indices array<int>, vals array<double>>" if sparse else "array<double>"
    )
    df = small_table(
        spark,
        list(enumerate(SPARSE_VECTORS if sparse else DENSE_VECTORS)) * 2,
        f"id int, x {vector_type}",
    )
    expected = [(0, 4.5, 1.0), (1, -0.5, 0.0), *((k, None, None) for k in (2, 3, 4))]
    assert_same_rows(model.score(df, "x").drop("x"), expected * 2)


def test_save_load_round_trip_is_exact(spark, table, tmp_path):
    model = train(to_examples(spark, DATA, sparse=False), Settings(iterations=2))
    model.save(str(tmp_path))
    loaded = LinearModel.load(spark, str(tmp_path))
    assert (loaded.kind, loaded.space, loaded.settings, loaded.summary) == (
        model.kind,
        model.space,
        model.settings,
        model.summary,
    )
    assert sorted(collect_rows(loaded.score(table))) == sorted(
        collect_rows(model.score(table))
    )
    assert "Python" not in get_physical_plan(loaded.score(table))


def test_solver_bounds_contain_logistic_minimum(spark):
    settings = replace(
        Settings.of("svm", reg_param=0.01, tolerance=1e-6), loss=LOGISTIC
    )
    solution = solve(to_examples(spark, DATA, sparse=False), settings)
    optimal_weights = solve_logistic_regression(DATA, 0.01)
    min_objective = (
        DATA.loss_sum("logistic", optimal_weights) / len(DATA)
        + 0.01 * (optimal_weights @ optimal_weights) / 2
    )
    assert solution.model.summary.converged
    assert (
        solution.lower_bound
        <= min_objective
        <= solution.objective
        <= min_objective * (1 + 1e-6)
    )


def test_solver_closes_duality_gap_for_hinge_loss(spark):
    solution = solve(
        to_examples(spark, DATA, sparse=False),
        Settings.of("svm", reg_param=0.05, tolerance=0.003),
    )
    assert solution.model.summary.converged
    assert solution.objective == pytest.approx(svm_lower_bound(DATA, 0.05), rel=0.005)


def test_solver_raises_when_unconverged_or_unregularized(spark):
    with pytest.raises(UnsolvedError, match="in 2 sweeps") as exc_info:
        solve(
            to_examples(spark, DATA, sparse=False),
            Settings(rule=L1, reg_param=0.01, iterations=2),
        )
    summary = exc_info.value.solution.model.summary
    assert (summary.iterations, summary.converged) == (2, False)
    with pytest.raises(ValueError, match="penalty"):
        solve(to_examples(spark, DATA, sparse=False), Settings())


def test_preset_estimator_defaults(spark):
    presets = (LogisticRegression, LinearSVM, LinearRegression, Lasso, Ridge)
    for kind, preset in zip(
        ("logistic", "svm", "linear", "lasso", "ridge"), presets, strict=True
    ):
        settings = preset().settings()
        assert (
            settings.kind,
            settings.step_size,
            settings.iterations,
            settings.fraction,
        ) == (kind, 1.0, 100, 1.0)
        assert (settings.reg_param, settings.local_steps, settings.batch_size) == (
            kind == "lasso",
            1,
            20,
        )


def test_estimator_supports_chained_setters_and_custom_loss_and_penalty(table):
    estimator = GradientDescent(
        optimizer="tiny_batch", idCol="row_id", shardCol="shard_id", tinyBatchSize=7
    )
    estimator.setLoss(HUBER).setPenalty(ELASTIC_NET).setStepSize(0.5).setRegParam(
        0.1
    ).setMiniBatchFraction(0.7)
    estimator.setNumIterations(2).setNumLocalIterations(2).setInitialWeights(
        [1, 0, 0, 1]
    )
    assert_matches_reference_fit(
        estimator.fit(table).fitted, DATA, estimator.settings(), [1, 0, 0, 1]
    )


def test_pipeline_save_load_round_trip_with_ml_vectors(spark, table, tmp_path):
    df = table.selectExpr(
        "row_id", "label", *(f"greatest(features[{k}], 0) AS x{k}" for k in range(4))
    )
    estimator = LinearSVM(
        optimizer="local_sgd",
        numIterations=2,
        numLocalIterations=2,
        idCol="row_id",
        numShards=3,
    )
    assembler = VectorAssembler(inputCols=df.columns[2:], outputCol="features")
    Pipeline(
        stages=[
            assembler,
            estimator.setParams(fitIntercept=True, predictionCol="class"),
        ]
    ).save(f"{tmp_path}/plan")
    Pipeline.load(f"{tmp_path}/plan").fit(df).save(f"{tmp_path}/model")
    model = PipelineModel.load(f"{tmp_path}/model")

    data = ReferenceDataset(
        [
            (k, k % 3, y, add_intercept(np.maximum(list(x.values()), 0)))
            for k, _, y, x in DATA.examples
        ]
    )
    assert_matches_reference_fit(model.stages[1].fitted, data, estimator.settings())
    scored_rows = (
        model.transform(df).orderBy(pmod("row_id", lit(3)), "row_id").collect()
    )
    assert [row["class"] for row in scored_rows] == list(
        data.margins(model.stages[1].fitted.weights.values) > 0
    )


def test_num_features_is_inferred_from_dense_ml_vectors(spark, table):
    vectors_df = table.withColumn("features", array_to_vector("features"))
    estimator = LogisticRegression(
        optimizer="tiny_batch", numIterations=2, idCol="row_id", shardCol="shard_id"
    )
    model = estimator.setParams(fitIntercept=True).fit(vectors_df)
    assert not model.fitted.space.sparse
    data_with_intercept = ReferenceDataset(
        [(*head, add_intercept(x.values())) for *head, x in DATA.examples]
    )
    assert_matches_reference_fit(
        model.fitted, data_with_intercept, estimator.settings()
    )
    assert (model.numFeatures, [model.intercept, *model.coefficients]) == (
        4,
        list(model.fitted.coefficients()),
    )

    inputs = [Vectors.dense([0, 2, 0, 0]), Vectors.sparse(4, [1], [2])]
    inputs += [Vectors.dense([1]), Vectors.sparse(9, [1], [2]), None]
    margins = [
        row.margin
        for row in model.transform(
            spark.createDataFrame(zip(inputs), ["features"])
        ).collect()
    ]
    assert (
        margins
        == [pytest.approx(model.intercept + 2 * model.coefficients[1])] * 2 + [None] * 3
    )
    with pytest.raises(ValueError, match="expected 5 weights"):
        estimator.setInitialWeights([0.0] * 7).fit(vectors_df)


def test_vector_udf_is_evaluated_once_per_row(spark, table):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf(VectorUDT())
    def to_vector(values):
        udf_calls.add(1)
        return Vectors.dense(values)

    estimator = LogisticRegression(
        optimizer="tiny_batch", numIterations=1, idCol="row_id", shardCol="shard_id"
    )
    vectors_df = table.withColumn("features", array_to_vector("features"))
    assert (
        get_physical_plan(estimator._examples(vectors_df, binary=True).usable()).count(
            "UDF(features"
        )
        == 1
    )
    scored_df = estimator.fit(vectors_df).transform(
        table.withColumn("features", to_vector("features"))
    )
    assert (
        len(scored_df.where("margin IS NOT NULL").select("margin").collect())
        == udf_calls.value
        == table.count()
    )


def test_sparse_ml_vectors_preserve_sparsity_and_size(spark):
    rows = [(float(k % 2), Vectors.sparse(50, [k % 4], [1.0])) for k in range(8)]
    df = spark.createDataFrame(
        [*rows, (1.0, Vectors.sparse(49, [0], [1.0]))], ["label", "features"]
    ).coalesce(1)
    model = LogisticRegression(numIterations=1, handleInvalid="skip").fit(df)
    assert model.fitted.space.sparse and model.fitted.summary.left_out == 1
    assert list(model.coefficients) == [-0.125, 0.125] * 2 + [0.0] * 46
    assert [row.prediction for row in model.transform(df).collect()] == [
        0.0,
        1.0,
    ] * 4 + [None]
    with pytest.raises(ValueError, match="expected 50 weights"):
        LogisticRegression(initialWeights=[1.0, 2.0]).fit(df)


def test_resumed_fit_preserves_initial_weights(spark, tmp_path):
    examples = to_examples(spark, DATA, sparse=False)
    initial_weights = [1.0, -1.0, 0.5, 0.0]
    settings = Settings(
        rule=L2, optimizer="local_sgd", iterations=2, reg_param=0.2, local_steps=2
    )
    train_resumably(examples, settings, str(tmp_path), initial_weights, stop_after=1)
    with pytest.raises(ValueError, match="start was"):
        train_resumably(examples, settings, str(tmp_path), [-1.0, 1.0, 0.5, 0.0])
    assert_matches_reference_fit(
        train_resumably(examples, settings, str(tmp_path)),
        DATA,
        settings,
        initial_weights,
    )


def test_estimator_can_be_tuned(table):
    ridge = Ridge(numIterations=20, stepSize=0.3, fitIntercept=True)
    grid = ParamGridBuilder().addGrid(ridge.regParam, [3.0, 0.01]).build()
    tuner = TrainValidationSplit(
        estimator=ridge,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    assert tuner.fit(table).bestModel.fitted.settings["reg_param"] == 0.01


def test_param_grid_can_vary_fit_intercept(table):
    svm = LinearSVM(numIterations=2)
    grid = (
        ParamGridBuilder()
        .addGrid(svm.stepSize, [0.5, 1.0])
        .addGrid(svm.fitIntercept, [False, True])
        .build()
    )
    data_with_intercept = ReferenceDataset(
        [(*head, add_intercept(x.values())) for *head, x in DATA.examples]
    )
    for params, model in zip(grid, svm.fit(table, grid), strict=True):
        assert_matches_reference_fit(
            model.fitted,
            data_with_intercept if params[svm.fitIntercept] else DATA,
            svm.copy(params).settings(),
        )


def test_estimator_rejects_invalid_rows_unless_set_to_skip(table):
    dirty_df = table.withColumn(
        "label", when(col("row_id") != 3, col("label")).otherwise(-1.0)
    )
    with pytest.raises(ValueError, match="1 rows have an unsound label"):
        LogisticRegression().fit(dirty_df)
    assert (
        LogisticRegression(numIterations=1, handleInvalid="skip")
        .fit(dirty_df)
        .fitted.summary.left_out
        == 1
    )


@pytest.mark.parametrize(
    "params", [{"loss": "poisson"}, {"featuresCol": "label"}, {"numShards": 0}], ids=str
)
def test_estimator_rejects_invalid_params(table, params):
    with pytest.raises(ValueError):
        GradientDescent(**params).fit(table)
