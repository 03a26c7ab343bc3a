"""What must hold where the package is shipped as a zip file, and whose ids are returned."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from pathlib import Path

import aulaflow
from aulaflow.llm.pieces import VOCABULARY, Pieces


def test_licence_texts_are_found_inside_a_zip_file(tmp_path):
    home = Path(aulaflow.__file__).parent
    archive = shutil.make_archive(str(tmp_path / "package"), "zip", home.parent, home.name)
    code = ("from aulaflow.llm import licenses; assert '.zip' in licenses.__file__; "
            "print(sum(1 for f in licenses.TEXTS.iterdir() for t in f.iterdir() if t.read_text()))")
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": archive},
                         cwd=tmp_path, capture_output=True, text=True, check=True)
    assert int(out.stdout) == len(list(home.glob("llm/license_texts/*/*.txt"))) > 5


def test_ids_are_those_of_the_agenda():
    pieces = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = ["Some words, ünd 7 more.", "long" * 60]
    expected, agree = pieces.encode(texts)
    assert agree == [True, True]

    class Broken:
        """A library that gives other ids."""
        def encode(self, parts, num_threads):
            return [[0, 0, 5] for _ in parts]

    pieces.clear()
    pieces.library = Broken()
    assert pieces.encode(texts) == (expected, [False, False])
