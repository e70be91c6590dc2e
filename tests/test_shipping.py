import subprocess
import sys
from pathlib import Path

from pyspark import SparkFiles

from tillroll.shipping import ship_library


def test_library_archive_is_shipped_once_and_importable(spark, tmp_path):
    ship_library(spark)
    ship_library(spark)
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("library-*.zip")
    script = f"import sys; sys.path.insert(0, '{archive}'); import tillroll.operators as found; print(found.__file__)"
    assert subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, text=True
    ).startswith(str(archive))
