"""Jobs and ready-made queries composed from the operators.

* ``jobs``    - loads, replaces, the daily refresh and publishing, over stored tables;
* ``queries`` - one ``(spark, root)`` function per query over a landing folder;
* ``reference_sql`` - the same queries written independently in SQL, for checking results.
"""
