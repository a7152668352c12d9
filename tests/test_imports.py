"""Every module imports before any Spark session exists."""

from __future__ import annotations

import pkgutil
import subprocess
import sys

import ledgerlens


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(ledgerlens.__path__, "ledgerlens.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
