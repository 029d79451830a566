"""A stand-in broker client for connector tests.

``brokerUrl`` names a folder: ``frames.json`` in it lists the frames to hand
out per destination (made up by the test), and every client writes the calls
made on it to ``calls-<id>.json`` there when it is closed.
"""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime
from urllib.parse import quote


class FolderClient:
    def __init__(self, brokerUrl, username=None, password=None, clientId=None, destination=None):
        self.folder = brokerUrl
        with open(os.path.join(brokerUrl, "frames.json"), encoding="utf-8") as f:
            frames = json.load(f).get(destination, [])
        for frame in frames:
            for key in ("brokerTime", "receivedAt"):
                try:
                    frame[key] = datetime.fromisoformat(frame[key])
                except (KeyError, TypeError, ValueError):
                    pass  # left as given, e.g. a value that cannot be landed
        self.frames = frames
        self.calls = {"destination": destination, "received": 0, "acknowledged": 0, "sends": [], "closed": False}

    def receive(self, timeout_ms):
        if self.calls["received"] >= len(self.frames):
            return None
        frame = self.frames[self.calls["received"]]
        self.calls["received"] += 1
        if frame.get("body") == "explode":
            raise RuntimeError("the broker connection dropped")
        return frame

    def acknowledge(self):
        self.calls["acknowledged"] = self.calls["received"]

    def send(self, destination, text):
        self.calls["sends"].append([destination, text])

    def close(self):
        self.calls["closed"] = True
        with open(os.path.join(self.folder, f"calls-{uuid.uuid4().hex}.json"), "w", encoding="utf-8") as f:
            json.dump(self.calls, f)


class SelectingClient(FolderClient):
    """Writes down the message selector it is given; it hands out every frame, matching or not."""

    def __init__(self, selector=None, **settings):
        super().__init__(**settings)
        self.calls["selector"] = selector


class LastingClient(FolderClient):
    """Remembers across clients how many frames of a destination were acknowledged, and starts after these."""

    def __init__(self, brokerUrl, destination=None, **settings):
        super().__init__(brokerUrl, destination=destination, **settings)
        self.settled = os.path.join(brokerUrl, f"settled-{quote(destination, safe='')}")
        self.before = 0
        if os.path.exists(self.settled):
            with open(self.settled, encoding="utf-8") as f:
                self.before = int(f.read())
        self.frames = self.frames[self.before:]

    def acknowledge(self):
        super().acknowledge()
        with open(self.settled, "w", encoding="utf-8") as f:
            f.write(str(self.before + self.calls["received"]))


def calls(folder):
    out = []
    for name in os.listdir(folder):
        if name.startswith("calls-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.append(json.load(f))
    return out
