from starsift.cli import available_queries, main


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(available_queries())
    assert "20 users" in descriptions["most_active"]


def test_run_prints_and_saves_query_result(spark, odd_dir, output, capsys):
    main(
        [
            "run",
            "most_active",
            "--data",
            odd_dir,
            "--output",
            output.path,
            "--show",
            "1",
        ],
        spark,
    )
    assert "rank_no" in capsys.readouterr().out
    assert output.read("results/most_active/run-0001").count() == 40


def test_run_writes_job_tables_to_output_dir(spark, odd_dir, output):
    main(["run", "rating_triples", "--data", odd_dir, "--output", output.path], spark)
    assert output.names() == ["movies", "results", "triples", "users"]
