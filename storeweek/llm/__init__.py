"""Training-data operators: packing, sharding, near duplicates, decontamination,
language and quality models, web archives and chat formatting.

Each operator module works on any DataFrame with the columns it names;
``queries`` applies the operators to a folder of tables.
"""
