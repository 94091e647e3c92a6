import re
from pathlib import Path

from docloom.llm import token_files


def test_readme_example_runs(spark, corpus_dirs, word_tokenizer, out_dir):
    readme = Path(token_files.__file__).with_name("README.md").read_text()
    [example] = re.findall("```python(.*?)```", readme, re.DOTALL)
    paths = {
        "/data/tokens": out_dir,
        "/data": corpus_dirs["given"],
        "/models/tokenizer.json": word_tokenizer,
    }
    exec(
        re.sub("|".join(paths), lambda match: paths[match[0]], example),
        {"spark": spark},
    )
    assert 700 < token_files.read_token_files(spark, out_dir).count() < 950
