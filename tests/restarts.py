"""Simulate streaming query failures for checkpoint recovery tests."""

from pathlib import Path


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()
