"""seedtopic: weakly supervised topic labelling of comment text on Spark.

Given a table of comments and one seed word per topic, the library cleans and
tokenizes the text, learns word vectors, expands every seed into its nearest
words, trains a classifier on those words and labels every comment.  All work is
expressed as DataFrame, Spark SQL, MLlib and Structured Streaming operations.

Sub-packages:

* ``functions``  column expressions (cleaning, tokens, stop words, vector maths)
* ``sources``    table schemas and readers, the raw feed parser, model storage
* ``operators``  DataFrame operators (corpus steps, neighbours, labels, metrics,
                 sketches, snapshots, classification)
* ``plans``      end-to-end jobs of the form ``job(spark, data_dir)``
* ``streaming``  Structured Streaming jobs over the comment feed
"""

__version__ = "0.2.0"
