"""Operators that prepare text for language-model training, each over whole Spark tables.

Text operators split words at ASCII white space, which is what ``bytes.split()``
does on UTF-8. They read only the columns they name, so extra columns of the
input, whatever they are called, can't clash with what they return.
"""
