"""The command-line launcher on small text files."""

import json

from tallyspark.__main__ import main
from tallyspark.sources.lines import read_text

from tests.test_parse import USER_JOB_LINES


def test_user_score_from_text_files(spark, tmp_out, capsys):
    with open(f"{tmp_out}/part-a.log", "w", encoding="utf-8") as f:
        f.write("\n".join(USER_JOB_LINES[:3]) + "\n")
    with open(f"{tmp_out}/part-b.log", "w", encoding="utf-8") as f:
        f.write("\r\n".join(USER_JOB_LINES[3:]) + "\r\n")  # CRLF: \r stays in the unread fifth field
    assert main(["user-score", "--input", tmp_out, "--output", f"{tmp_out}/out"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"parse_errors": 1, "rejected_lines": 1}
    assert sorted(r.line for r in read_text(spark, f"{tmp_out}/out").collect()) == [
        "user: user0_AzureBilby, total_score: 8",
        "user: user2_AsparagusPig, total_score: 20",
        "user: user9_AzureBilby, total_score: 5",
        "user: user9_BattleshipGreyPossum, total_score: 14",
    ]


def test_team_score_and_ingest_from_a_table(spark, tmp_out, capsys):
    rows = [
        ("scores/dt=2026-03-09/c-00.log", 1, "a,t1,5,60000,x"),
        ("scores/dt=2026-03-09/c-00.log", 2, "broken"),
        ("scores/dt=2026-03-10/c-00.log", 1, "b,t1,2,61000,x"),
    ]
    table = f"{tmp_out}/log.parquet"
    spark.createDataFrame(rows, "log_file string, line_no long, line string").write.parquet(table)

    assert main(["team-score", "--table", table, "--output", f"{tmp_out}/teams", "--window", "1 hour"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"parse_errors": 1, "rejected_lines": 1}
    assert [r.line for r in read_text(spark, f"{tmp_out}/teams").collect()] == ["start: 0, team: t1, total_score: 7"]

    assert main(["ingest", "--table", table, "--root", f"{tmp_out}/landed", "--by-day"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary == {"input_lines": 3, "valid_lines": 2, "rejected_lines": 1, "parse_errors": 1}
    assert spark.read.parquet(f"{tmp_out}/landed/landed/kind=event").count() == 2
