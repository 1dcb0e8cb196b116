"""DataFrame operators.  Each takes and returns DataFrames and works on batch
and, unless its docstring says otherwise, streaming input."""
