"""The command-line runner lists every job and rejects unknown ones."""

import pytest

from cellmix.__main__ import main
from cellmix.jobs import registry


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "response_comparison" in listed and "streaming_feed_ingest" in listed
    assert listed == sorted(registry())


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
