import re
from pathlib import Path

from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import SHOPPERS


def test_readme_example_runs(spark, messy, capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "shoppers": load_table(spark, messy, SHOPPERS)})
    assert "mean_annual_income" in capsys.readouterr().out
