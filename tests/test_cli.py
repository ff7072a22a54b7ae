"""The command-line runner lists jobs and runs one by name."""

import pytest

from tierwise.__main__ import main
from tierwise.jobs import JOBS
from tierwise.operators.scoring import FIXED_MODEL
from tierwise.sources.files import write_csv
from tierwise.sources.model_table import save_model
from tierwise.sources.tables import Warehouse


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    assert len(listed) >= 80


def test_runs_a_job_and_writes_its_output(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/tiers"
    assert main(["tier_summary", f"{data_root}/sf0.001", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert [r["campaign_tier"] for r in sorted(rows, key=lambda r: r["tier_rank"])] == [
        "Priority", "High Reach", "Broad Reach", "Suppress",
    ]


def test_run_date_moves_the_audience(spark, data_root, scratch_dir):
    """Customers qualify by the run date: none do ten years later."""
    sizes = []
    for i, date in enumerate([[], ["--set", "as_of=2026-08-01"], ["--set", "as_of=2036-08-01"]]):
        assert main(["dormant_high_value", f"{data_root}/sf0.01", *date, "--output", f"{scratch_dir}/{i}"]) == 0
        sizes.append(spark.read.parquet(f"{scratch_dir}/{i}").count())
    assert sizes[0] == sizes[1] > 0 == sizes[2]


def test_explorer_filters(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    options = ["--set", "tiers=Suppress", "--set", "driver=seasonal", "--set", "min_score=0.02"]
    assert main(["segment_filter", folder, *options, "--output", f"{scratch_dir}/some"]) == 0
    assert main(["campaign_report", folder, "--output", f"{scratch_dir}/all"]) == 0
    seasonal, others = "recent_behavior_contribution_pct", ("base_score_contribution_pct", "momentum_contribution_pct")
    expected = [
        r["customer_id"]
        for r in spark.read.parquet(f"{scratch_dir}/all").collect()
        if r["campaign_tier"] == "Suppress" and (r["predicted_score"] or 0) >= 0.02
        and None not in (r[seasonal], *(r[o] for o in others)) and r[seasonal] >= max(r[o] for o in others)
    ]
    found = [r["customer_id"] for r in spark.read.parquet(f"{scratch_dir}/some").collect()]
    assert expected and sorted(found) == sorted(expected)


def test_trains_on_csv_and_scores_with_the_saved_model(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    features = Warehouse(spark, folder).customer_features
    write_csv(features, f"{scratch_dir}/features")
    assert main(["train_on_file", f"{scratch_dir}/features", "--set", f"output_path={scratch_dir}/csv"]) == 0
    assert main(["train_model", folder, "--set", f"output_path={scratch_dir}/table"]) == 0
    models = [spark.read.parquet(f"{scratch_dir}/{m}/model").orderBy("position").collect() for m in ("csv", "table")]
    assert [r["position"] for r in models[0]] == [r["position"] for r in models[1]]
    for a, b in zip(*models):
        assert a["coefficient"] == pytest.approx(b["coefficient"], abs=1e-6)
    save_model(spark, FIXED_MODEL, f"{scratch_dir}/fixed")
    paths = {"model_path": "fixed", "output_path": "scores"}
    options = [w for k, v in paths.items() for w in ("--set", f"{k}={scratch_dir}/{v}")]
    job = ["score_saved_model", f"{scratch_dir}/features", *options, "--set", "file_format=csv"]
    assert main([*job, "--output", f"{scratch_dir}/copy"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/copy").count() == features.count()


@pytest.mark.parametrize("options", [["as_of=2026-08-01"], ["tiers"], ["min_score=high"]])
def test_options_that_do_not_fit_are_refused(options, capsys):
    job = "tier_summary" if "as_of" in options[0] else "segment_filter"
    with pytest.raises(SystemExit):
        main([job, "unused", *(w for o in options for w in ("--set", o))])
    assert "error" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["score_saved_model", "unused"])
    assert "model_path" in capsys.readouterr().err
