from logscope.jobs import main

main()
