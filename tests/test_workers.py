"""Python steps run on workers that cannot see the source tree."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap


def test_python_steps_run_outside_the_source_tree(tmp_path, sf_small):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from milpa.session import build_session
        from milpa.plans import images, leaf
        spark = build_session("local[2]", conf={{"spark.checkpoint.dir": {str(tmp_path / "ck")!r}}})
        print(leaf.leaf_photo_validation(spark, {sf_small!r}).count())
        print(images.rejected_archive_members(spark, {sf_small!r}).count())
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
