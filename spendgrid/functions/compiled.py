"""Column expressions built once per session and reused by later jobs."""

from __future__ import annotations

_COMPILED: dict = {}


def compiled(key, build):
    """The expression for ``key``, built by ``build()`` on first use.

    Rule, filter and metadata expressions take thousands of Python calls to
    build. They name columns rather than bind to one DataFrame, so the same
    key (for example the plan text and the line schema) gives an expression
    that every later job can reuse. Keys are small and the cache is bounded.
    """
    if key not in _COMPILED:
        if len(_COMPILED) > 64:
            _COMPILED.clear()
        _COMPILED[key] = build()
    return _COMPILED[key]
