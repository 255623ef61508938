"""Fake services that record their calls on disk, since tests cannot inspect Spark's Python workers."""

import uuid
from pathlib import Path

from cloakfeed.service import Limits, Reply, Request, TokenStandIn


class CountingService(TokenStandIn):
    """Token service that writes each task's call count to a file."""

    def __init__(self, folder: Path):
        super().__init__()
        self._folder = folder
        folder.mkdir()

    def open(self, limits: Limits) -> None:
        self._calls = 0

    async def send(self, request: Request) -> Reply:
        self._calls += 1
        return await super().send(request)

    def close(self) -> None:
        (self._folder / uuid.uuid4().hex).write_text(str(self._calls))

    def calls_by_task(self) -> list[int]:
        return [int(path.read_text()) for path in self._folder.iterdir()]

    def calls(self) -> int:
        return sum(self.calls_by_task())
