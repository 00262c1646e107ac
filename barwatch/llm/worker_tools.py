"""What a Python worker keeps from one task to the next: a vocabulary or a model, with the words that it has met.

Spark uses its workers again for later steps, so a tool that stayed would take memory
from all that follow. Of the tools asked for here, a worker therefore keeps only the last.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept_tool(key: Hashable, make: Callable[[], Any]) -> Any:
    """The tool of this name; a new one takes the place of the last."""
    if key not in _kept:
        _kept.clear()
        # Tools refer to themselves through their methods, so only the collector frees them.
        gc.collect()
        _kept[key] = make()
    return _kept[key]
