"""SQL expression builders for XML. Attribute values and text are escaped; null attributes are omitted."""

from loadsift.functions.sql import literal
from loadsift.functions.text import xml_escape

DECLARATION = literal('<?xml version="1.0" encoding="UTF-8"?>')


def start_tag(tag: str, /, **attributes: str) -> str:
    """Build an element's opening tag."""
    escaped_values = {
        name: xml_escape(f"CAST({value} AS STRING)")
        for name, value in attributes.items()
    }
    attribute_exprs = [
        f"""' {name}="' || {value} || '"'""" for name, value in escaped_values.items()
    ]
    return f"concat_ws('', {', '.join([literal(f'<{tag}'), *attribute_exprs, literal('>')])})"


def element(tag: str, /, *children: str, **attributes: str) -> str:
    """Build an element from children that are already serialized XML strings or arrays. Null children are omitted."""
    return f"concat_ws('', {', '.join([start_tag(tag, **attributes), *children])}, '</{tag}>')"


def text_element(tag: str, text: str, /, **attributes: str) -> str:
    """Build an element containing escaped text. Evaluates to null if the text is null."""
    return f"concat({start_tag(tag, **attributes)}, {xml_escape(text)}, '</{tag}>')"


def line(section: int | str, part: str, text: str) -> str:
    """Build a document line as `struct(position, line)`. Each section is ordered 'head', sorted 'body', 'foot'."""
    part_index = ["head", "body", "foot"].index(part)
    return f"struct(struct({section} AS section, {part_index} AS part) AS position, {text} AS line)"
