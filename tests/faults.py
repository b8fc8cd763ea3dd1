"""Fault injection for failing a write at commit time."""

from studyclock.sinks.files import Folder


def inject_commit_failure(monkeypatch, table, error):
    """Raise `error` after the files of `table` are written but before they are committed."""
    original_move = Folder.move

    def move_or_raise(folder, name, new_name):
        if folder.path.endswith(table):
            raise error
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", move_or_raise)
