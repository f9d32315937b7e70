import pytest

from tests.llm.support import prose, table
from touchline.llm.__main__ import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_cli_option_is_passed_to_operator(spark, tmp_path):
    text = prose(1, 35)
    output_path = f"{tmp_path}/saved"
    table(spark, [(1, text), (2, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "deduplicated_texts",
            str(tmp_path),
            "--min-words",
            "30",
            "--save",
            output_path,
        ]
    )
    assert dict(spark.read.parquet(output_path).select("doc_id", "text").collect()) == {
        1: text,
        2: "",
    }
