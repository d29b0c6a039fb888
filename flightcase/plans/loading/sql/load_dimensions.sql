SELECT dimension, id, code, name FROM code_lines
