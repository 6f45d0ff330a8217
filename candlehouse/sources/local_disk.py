"""Options that speed up Spark's writer when creating many small files on a local or mounted disk.

Without its native library, Hadoop forks a ``chmod`` process for every directory and file, which dominates write time.
This cannot be disabled, so the write uses a subclass of Hadoop's local file system whose ``setPermission`` makes the
system call directly. The class is compiled at runtime with Spark's bundled Janino compiler, so it needs no build step.
"""

import tempfile
import threading
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

_CLASS = "candlehouse.DirectLocalFileSystem"
_SOURCE = """
package candlehouse;

import org.apache.hadoop.fs.Path;
import org.apache.hadoop.fs.RawLocalFileSystem;
import org.apache.hadoop.fs.permission.FsPermission;

public class DirectLocalFileSystem extends RawLocalFileSystem {
    public void setPermission(Path path, FsPermission permission) throws java.io.IOException {
        Integer mode = Integer.valueOf((int) permission.toShort());
        try {
            java.nio.file.Files.setAttribute(pathToFile(path).toPath(), "unix:mode", mode);
        } catch (UnsupportedOperationException notUnix) {
            super.setPermission(path, permission);
        }
    }
}
"""

_LOCK = threading.Lock()


def write_options(spark: SparkSession) -> dict[str, str]:
    """Return options for one write in this session. They also skip checksum files; Parquet has its own checksums."""
    with _LOCK:
        _add_jar(spark)
    return {"fs.file.impl": _CLASS, "fs.file.impl.disable.cache": "true"}


@lru_cache(maxsize=4)
def _add_jar(spark: SparkSession) -> None:
    spark.sql(f"ADD JAR '{_build_jar(spark.sparkContext).as_uri()}'")


@lru_cache(maxsize=1)
def _build_jar(context: SparkContext) -> Path:
    """Compile the class into a JAR on the driver, for Spark to distribute to the executors."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    hadoop_conf = context._jsc.hadoopConfiguration()
    compiler.setParentClassLoader(hadoop_conf.getClassLoader())
    compiler.cook(_SOURCE)
    # On the driver, Hadoop does not load classes from added JARs.
    hadoop_conf.setClassLoader(compiler.getClassLoader())
    jar_path = Path(
        tempfile.mkdtemp(dir=context._temp_dir), "candlehouse-local-disk.jar"
    )
    with zipfile.ZipFile(jar_path, "x") as jar:
        jar.writestr(
            f"{_CLASS.replace('.', '/')}.class", bytes(compiler.getBytecodes()[_CLASS])
        )
    return jar_path
