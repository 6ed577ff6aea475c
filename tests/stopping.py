"""Fault injection helpers that simulate a job crashing mid-run."""

from contextlib import contextmanager

import pytest

from modelyard.sources.storage import Folder

_STOP_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_publishing(name: str):
    """Inject and expect a failure after the named folder is staged but before it is published."""
    original_staged = Folder.staged

    @contextmanager
    def stage_then_fail(folder: Folder):
        with original_staged(folder) as staging_folder:
            yield staging_folder
            if folder.path.endswith(f"/{name}"):
                raise RuntimeError(_STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        patch.setattr(Folder, "staged", stage_then_fail)
        yield


@contextmanager
def stop_after_publishing(name: str):
    """Inject and expect a failure immediately after the named folder is published."""
    original_staged = Folder.staged

    @contextmanager
    def publish_then_fail(folder: Folder):
        with original_staged(folder) as staging_folder:
            yield staging_folder
        if folder.path.endswith(f"/{name}"):
            raise RuntimeError(_STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        patch.setattr(Folder, "staged", publish_then_fail)
        yield
