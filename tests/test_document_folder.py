"""Document files in several encodings, good and bad, loaded from a folder."""

from pathlib import Path
from treeforge.sources.pmml_reader import document_text


def test_text_of_each_encoding():
    for encoding, named in [("utf-8", "UTF-8"), ("utf-16", "UTF-16"), ("latin-1", "ISO-8859-1"), ("utf-8-sig", "utf-8")]:
        text = f'<?xml version="1.0" encoding="{named}"?><a b="Café"/>'
        assert document_text(text.encode(encoding)) == text
    assert document_text("<a b='Café'/>".encode()) == "<a b='Café'/>"
    assert document_text("<a b='Café'/>".encode("latin-1")) == document_text(b"<?xml version='1.0' encoding='none'?>") == ""
