"""tessera: Spark jobs for a multi-tenant real-versus-fake image classification service.

The package turns the service's raw inputs (task and training-job tables, the
outbox, the inference-result topic, uploaded images and training archives) into
DataFrames that answer operational questions and drive the pipelines: dataset
preparation, training, scoring and the per-task fan-in of results.

Layout:

* ``sources``   readers and decoders for tables, topics, archives and images
* ``functions`` column expressions shared by many jobs
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``plans``     end-to-end jobs over table locations, one per question asked
* ``streaming`` Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
