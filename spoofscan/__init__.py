"""spoofscan: Spark jobs that find spoofed satellite-navigation signals in receiver logs.

Modules:

* ``functions.numbers`` - lenient number reading and IEEE arithmetic as column expressions;
* ``sources`` - Parquet data folders, headed CSV logs, the shared work folder;
* ``operators`` - cleaning, skew-safe series operators, features, reports,
  encoding and splitting, decision metrics, the boosted-tree learner, mergeable moments;
* ``plans`` - queries over a data folder, writing jobs, training and scoring;
* ``streaming`` - Structured Streaming jobs with exactly-once table sinks;
* ``session`` - adaptive-execution settings the plans rely on.
"""
