"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import pytest

from footfall import cli, schema
from tests.rows import noon_plus, record, make_session, user, write_dataset


@pytest.fixture
def footfall(spark, store, capsys):
    def run(command, *args, root=store.root.path):
        assert cli.main([command, root, *map(str, args), "--now", "2026-04-22"]) == 0
        return capsys.readouterr().out

    return run


def test_end_to_end_load_replay_and_report(footfall, store, tmp_path):
    tables = {
        "new_users": [user(1, row_id=1)],
        "new_sessions": [make_session(1, row_id=1)],
    }
    data_dir = write_dataset(tmp_path / "data", **tables)
    assert "|0 " in footfall("sql", "SELECT count(*) FROM events")
    footfall("run", data_dir)
    footfall("nightly", data_dir)

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "first.jsonl").write_text(f"{record()}\n{record('SIGNUP')}\n")
    assert "stored_events=1" in footfall("stream", inbox, "--text", "--until-idle")
    assert "events_written=0, letters_written=0" in footfall("ingest", inbox, "--text")
    footfall("replay")
    assert (store.events.read().count(), store.dead_letters.read().count()) == (2, 0)
    assert "|signup    |2    |100.0|" in footfall("report")


def test_maintenance_lists_unused_folders_from_previous_runs(footfall, store):
    assert footfall("seed", "--events", 300) == "300 events added\n"
    assert footfall("compact") == "" and footfall("unused") == ""
    expired, warning, folder = footfall("expire", "2026-02-15", "--wait").splitlines()
    assert expired == "expired: 2026-01-01" and warning.startswith(
        "no storage was freed"
    )
    assert footfall("unused") == f"{folder}\n"
    assert [path.rpartition("/")[2] for path in footfall("unused").split()] == [
        "event_month=2026-01-01"
    ]
    with store.lease:
        assert cli.main(["compact", store.root.path]) == cli.EXIT_BUSY


def test_user_errors_log_concise_message(store, tmp_path, caplog):
    assert cli.main(["ingest", store.root.path, str(tmp_path / "nowhere")]) == 1
    assert cli.main(["sql", store.root.path, "SELEC 1"]) == 1
    assert "Path does not exist" in caplog.text and "Syntax error" in caplog.text
