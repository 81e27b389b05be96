from eventlake.session import run_dir, shared_dir


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    folder = shared_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert folder.replace("file:", "").startswith(configured.replace("file:", ""))


def test_run_dirs_are_fresh_folders_under_it(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark)) and second.startswith(shared_dir(spark))
