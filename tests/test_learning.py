"""Evaluate models against simple baselines on held-out data, and on small synthetic logs with known structure."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from jobtrail.learning import anomalies, clusters, templates
from jobtrail.model import ERRORED, LOGS, STARTED, STATUS
from jobtrail.plans import models, sql
from tests.landing import make_entry, log, make_status_payload
from tests.support import frame, rows, run_sql, get_sample_folder

CUTOFF_DATE = "2026-04-01"


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="module")
def ended_plugins(folder):
    statement = f"""
        SELECT job_id, image, run_us, outcome <> 'finishedSuccessfully' AS failed, runs.created_at < '{CUTOFF_DATE}' AS early
        FROM ({sql.build_statement("workflow_submit")}) runs JOIN ({sql.build_statement("step_durations")}) USING (job_id)
        WHERE job_type = 'plugin' AND outcome IS NOT NULL"""
    return run_sql(statement, folder).to_pandas().set_index("job_id").sort_index()


def to_pandas_by_job(df):
    return df.toPandas().set_index("job_id").sort_index()


def compute_auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_failure_risk_is_no_worse_than_per_image_failure_rate_baseline(
    spark, folder, ended_plugins
):
    train = ended_plugins[ended_plugins.early]
    holdout = ended_plugins[~ended_plugins.early]
    baseline = holdout.image.map(train.groupby("image").failed.mean()).fillna(
        train.failed.mean()
    )
    result = to_pandas_by_job(models.plugin_failure_risk(spark, folder))
    assert result.failed.equals(holdout.failed) and result.risk.between(0, 1).all()
    assert ((result.risk - holdout.failed) ** 2).mean() <= (
        (baseline - holdout.failed) ** 2
    ).mean()


def test_runtime_model_beats_per_image_median_baseline(spark, folder, ended_plugins):
    successful_runs = ended_plugins[~ended_plugins.failed & (ended_plugins.run_us > 0)]
    train = successful_runs[successful_runs.early]
    holdout = successful_runs[~successful_runs.early]
    baseline = holdout.image.map(train.groupby("image").run_us.median()).fillna(
        train.run_us.median()
    )
    result = to_pandas_by_job(models.plugin_runtime_model(spark, folder))
    assert (result.run_us == holdout.run_us).all()
    assert (
        np.log(result.predicted_us / holdout.run_us).abs().mean()
        < 0.8 * np.log(baseline / holdout.run_us).abs().mean()
    )


def test_log_text_model_beats_error_line_ratio_baseline(spark, folder):
    statement = f"""
        SELECT job_id, outcome <> 'finishedSuccessfully' AS failed,
            avg((severity IS NOT DISTINCT FROM 'error')::INT) AS errors
        FROM ({sql.build_statement("rated_lines")}) JOIN ({sql.build_statement("step_durations")}) USING (job_id, job_type)
        WHERE job_type = 'plugin' AND is_first AND ended_at >= '{CUTOFF_DATE}'
        GROUP BY ALL"""
    holdout = run_sql(statement, folder).to_pandas().set_index("job_id").sort_index()
    result = to_pandas_by_job(models.failure_from_logs(spark, folder))
    assert result.failed.equals(holdout.failed) and result.score.between(0, 1).all()
    assert compute_auc(result.score, holdout.failed) > compute_auc(
        holdout.errors, holdout.failed
    )


@pytest.mark.parametrize(
    "query",
    [
        models.plugin_failure_risk,
        models.plugin_runtime_model,
        models.failure_from_logs,
        models.failure_clusters,
        models.log_template_discovery,
        models.log_anomaly_scores,
    ],
)
def test_models_handle_missing_history_and_empty_input(spark, tangle, landing, query):
    result = query(spark, tangle.path).drop("exit_code", "telling_line").toPandas()
    assert len(result) > 0 and not result.isna().any(axis=None)
    assert query(spark, landing.path).count() == 0


def generate_random_word(rng):
    return "".join(rng.choices("abcdefghij", k=9))


def test_discovers_templates_and_field_kinds(landing):
    rng = Random(1)
    generators = [
        lambda: f"INFO user {generate_random_word(rng)} logged in",
        lambda: f"INFO wrote {rng.randrange(10**6)} to /tmp/{generate_random_word(rng)}",
        lambda: f"sha256 check took {rng.randrange(5)} ms",
        lambda: "all done",
        lambda: "{} pass {} loss {} step {}".format(*rng.choices(range(6), k=4)),
    ]
    landing.land(
        log_stream=[make_entry(n, log(generators[n % 5](), n)) for n in range(250)]
        + [make_entry(250, log(" ", 0))]
    )
    assert rows(
        templates.discover_templates(landing.data.events(LOGS)),
        "template",
        "lines",
        "field_kinds",
    ) == [
        ("<*> pass <*> loss <*> step <*>", 50, ("number",) * 4),
        ("INFO user <*> logged in", 50, ("text",)),
        ("INFO wrote <*> to <*>", 50, ("number", "path")),
        ("all done", 50, ()),
        ("sha256 check took <*> ms", 50, ("number",)),
    ]


def test_failures_with_same_cause_share_a_cluster(landing):
    rng = Random(2)
    causes = [
        ("[ERROR] disk full on {}", 1),
        ("KeyError: no column {}", 1),
        ("heap of {} keeps growing", 137),
    ]
    landing.land(
        status_stream=[
            make_entry(
                n,
                make_status_payload(
                    ERRORED, n, job_id=str(n), exit_code=causes[n % 3][1]
                ),
            )
            for n in range(150)
        ],
        log_stream=[
            make_entry(
                n,
                log(
                    causes[n % 3][0].format(generate_random_word(rng)), n, job_id=str(n)
                ),
            )
            for n in range(150)
        ],
    )
    failures = clusters.extract_failure_features(
        landing.data.events(STATUS), landing.data.events(LOGS)
    )
    assignments = rows(
        clusters.cluster_failures(failures),
        "job_id",
        "cluster",
        "cluster_size",
        "is_example",
    )
    assert (
        len({(int(job_id) % 3, cluster) for job_id, cluster, _, _ in assignments}) == 3
    )
    assert [size for _, _, size, is_example in assignments if is_example] == [
        50,
        50,
        50,
    ]


def test_each_cause_gets_its_own_cluster_regardless_of_frequency(landing):
    rng = Random(3)
    causes = [" ".join(generate_random_word(rng) for _ in range(3)) for _ in range(70)]
    cause_by_job = [0] * 700 + [
        cause for cause in range(1, 70) for _ in range(1 + cause % 7)
    ]
    log_lines = (
        (job, seconds, line)
        for job, cause in enumerate(cause_by_job)
        for seconds, line in enumerate(
            [
                f"[ERROR] {causes[cause]} in {generate_random_word(rng)}",
                *["shutting down"] * 4,
            ]
        )
    )
    landing.land(
        status_stream=[
            make_entry(n, make_status_payload(ERRORED, n, job_id=str(n), exit_code=1))
            for n in range(len(cause_by_job))
        ],
        log_stream=[
            make_entry(n, log(line, seconds, job_id=str(job)))
            for n, (job, seconds, line) in enumerate(log_lines)
        ],
    )
    failures = clusters.extract_failure_features(
        landing.data.events(STATUS), landing.data.events(LOGS)
    )
    assignments = rows(
        clusters.cluster_failures(failures), "job_id", "cluster", "label"
    )
    assert (
        len({(cause_by_job[int(job)], cluster) for job, cluster, _ in assignments})
        == len({row[1] for row in assignments})
        == 70
    )
    assert all(
        set(causes[cause_by_job[int(job)]].split()) <= set(label.split())
        for job, _, label in assignments
    )


def test_recurring_filenames_do_not_prevent_one_off_variants_from_clustering(spark):
    rng = Random(4)
    recurring_names, one_off_names = (
        [generate_random_word(rng) for _ in range(size)] for size in (50, 500)
    )
    messages = [
        ("recurring", f"could not open input file {name}")
        for name in recurring_names * 10
    ]
    messages += [
        ("one-off", f"could not open input file {name}") for name in one_off_names
    ]
    messages += [("other", "out of memory")] * 100
    failures = frame(
        spark,
        [
            (str(job), "plugin", 1, kind, sorted(text.split()))
            for job, (kind, text) in enumerate(messages)
        ],
        "job_id string, job_type string, exit_code int, telling_line string, terms array<string>",
    )
    examples = rows(
        clusters.cluster_failures(failures).where("is_example"),
        "telling_line",
        "cluster_size",
    )
    assert Counter(examples) == {
        ("one-off", 500): 1,
        ("other", 100): 1,
        ("recurring", 10): 50,
    }


def test_injected_anomalies_are_flagged_with_correct_reason(landing):
    logs = {
        f"usual{n}": [(f"step {i} done", i) for i in range(9 + n % 3)]
        for n in range(30)
    }
    logs["volume"] = [(f"step {i} done", i / 20) for i in range(200)]
    logs["wording"] = [("segmentation fault", i) for i in range(10)]
    logs["timing"] = [(f"step {i} done", i * 900) for i in range(10)]
    lines = [
        log(line, seconds, job_id=job)
        for job, job_lines in logs.items()
        for line, seconds in job_lines
    ]
    landing.land(
        status_stream=[
            make_entry(n, make_status_payload(STARTED, 0, job_id=job, image="tool"))
            for n, job in enumerate(logs)
        ],
        log_stream=[make_entry(n, line) for n, line in enumerate(lines)],
    )
    scores = anomalies.score_steps(
        landing.data.events(STATUS), landing.data.events(LOGS)
    )
    flagged = rows(scores.where("anomalous"), "job_id", "reason")
    assert flagged == [(name, name) for name in ("timing", "volume", "wording")]
