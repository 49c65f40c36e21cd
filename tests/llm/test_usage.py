import re
from pathlib import Path

from segmentry import llm
from segmentry.cli import main
from segmentry.llm.queries import JOBS
from segmentry.sources.store import Target
from tests.llm.corpus import read_sample_rows


def test_job_writes_output_under_job_name(spark, sample, target):
    main(["exact_copies", "--source", sample, "--target", target, "--show", "0"], JOBS)
    output_df = Target(spark, target).read("exact_copies")
    assert output_df.count() == len(read_sample_rows(sample, "documents", "doc_id"))


def test_readme_example_runs(spark, corpus, tokenizer_path, target):
    readme = (Path(llm.__file__).parent / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    docs_df = corpus(["One text", "one  text", "another"])
    namespace = {"docs": docs_df, "tokenizer_path": tokenizer_path, "target": target}
    exec(example, namespace)
    assert [sorted(row.doc_ids) for row in namespace["stored"].collect()] == [[0, 2]]
