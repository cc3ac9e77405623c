"""Default names and lists. Each can be overridden through a parameter of the operators that use it."""

METRIC_PREFIX = "sqlserver."

# Tags that mark a point as coming from the database tier.
DATABASE_TIER_TAGS = ("role:database", "app:sqlserver")

# Host check states. The gauge value is the state's index in this tuple.
CHECK_STATES = ("OK", "WARNING", "CRITICAL")

# Wait types of idle background tasks, which do not indicate server bottlenecks.
BENIGN_WAITS = tuple("""
    BROKER_EVENTHANDLER BROKER_RECEIVE_WAITFOR BROKER_TASK_STOP BROKER_TO_FLUSH BROKER_TRANSMITTER
    CHKPT CLR_AUTO_EVENT CLR_MANUAL_EVENT CLR_SEMAPHORE CXCONSUMER DBMIRRORING_CMD
    DBMIRROR_DBM_EVENT DBMIRROR_EVENTS_QUEUE DBMIRROR_WORKER_QUEUE DIRTY_PAGE_POLL
    DISPATCHER_QUEUE_SEMAPHORE EXECSYNC FSAGENT FT_IFTSHC_MUTEX FT_IFTS_SCHEDULER_IDLE_WAIT
    HADR_CLUSAPI_CALL HADR_FILESTREAM_IOMGR_IOCOMPLETION HADR_LOGCAPTURE_WAIT
    HADR_NOTIFICATION_DEQUEUE HADR_TIMER_TASK HADR_WORK_QUEUE KSOURCE_WAKEUP LAZYWRITER_SLEEP
    LOGMGR_QUEUE MEMORY_ALLOCATION_EXT ONDEMAND_TASK_QUEUE PREEMPTIVE_XE_GETTARGETSTATE
    PWAIT_ALL_COMPONENTS_INITIALIZED PWAIT_DIRECTLOGCONSUMER_GETNEXT QDS_ASYNC_QUEUE
    QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP QDS_PERSIST_TASK_MAIN_LOOP_SLEEP
    QDS_SHUTDOWN_QUEUE REDO_THREAD_PENDING_WORK REQUEST_FOR_DEADLOCK_SEARCH RESOURCE_QUEUE
    SERVER_IDLE_CHECK SLEEP_BPOOL_FLUSH SLEEP_DBSTARTUP SLEEP_DCOMSTARTUP SLEEP_MASTERDBREADY
    SLEEP_MASTERMDREADY SLEEP_MASTERUPGRADED SLEEP_MSDBSTARTUP SLEEP_SYSTEMTASK SLEEP_TASK
    SLEEP_TEMPDBSTARTUP SNI_HTTP_ACCEPT SP_SERVER_DIAGNOSTICS_SLEEP SQLTRACE_BUFFER_FLUSH
    SQLTRACE_INCREMENTAL_FLUSH_SLEEP SQLTRACE_WAIT_ENTRIES WAITFOR WAITFOR_TASKSHUTDOWN
    WAIT_FOR_RESULTS WAIT_XTP_CKPT_CLOSE WAIT_XTP_HOST_WAIT WAIT_XTP_OFFLINE_CKPT_NEW_LOG
    WAIT_XTP_RECOVERY XE_DISPATCHER_JOIN XE_DISPATCHER_WAIT XE_TIMER_EVENT
    """.split())

# Operating system counters to monitor on a database host; * matches any instance.
WATCHED_COUNTERS = (
    r"\LogicalDisk(*)\% Free Space",
    r"\LogicalDisk(*)\Free Megabytes",
    r"\PhysicalDisk(*)\Avg. Disk Read Queue Length",
    r"\PhysicalDisk(*)\Avg. Disk sec/Read",
    r"\PhysicalDisk(*)\Avg. Disk sec/Write",
    r"\PhysicalDisk(*)\Avg. Disk Write Queue Length",
    r"\PhysicalDisk(*)\Current Disk Queue Length",
    r"\PhysicalDisk(*)\Disk Bytes/sec",
    r"\PhysicalDisk(*)\Disk Read Bytes/sec",
    r"\PhysicalDisk(*)\Disk Write Bytes/sec",
    r"\Processor Information(*)\% Processor Time",
    r"\SQLServer:Access Methods\Page Splits/sec",
    r"\SQLServer:Databases(*)\Transactions/sec",
    r"\SQLServer:Databases(*)\Write Transactions/sec",
    r"\SQLServer:General Statistics\Processes blocked",
    r"\SQLServer:Replication Dist.(*)\Dist:Delivery Latency",
    r"\SQLServer:Replication Logreader(*)\Logreader:Delivered Cmds/sec",
    r"\SQLServer:SQL Statistics\Batch Requests/sec",
    r"\SQLServer:Wait Statistics(*)\Log write waits",
    r"\SQLServer:Wait Statistics(*)\Page IO latch waits",
)

# SQL Server system databases, whose counter instances are not reported.
SYSTEM_DATABASES = ("master", "model", "msdb", "mssqlsystemresource")
